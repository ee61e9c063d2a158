WITH cutoffs AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(arrived_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(arrived_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS cutoff
  FROM raw_answers
),
answers AS (
  SELECT UPA, V1008, A001, arrived_at AT TIME ZONE 'UTC' AS arrived, file_id, line_no,
         try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
         try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes,
         coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
         OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
),
known AS (
  SELECT * FROM cutoffs JOIN answers ON arrived < cutoff
  QUALIFY row_number() OVER (PARTITION BY cutoff, UPA, V1008, A001, ano, mes ORDER BY arrived DESC, file_id DESC, line_no DESC) = 1
),
rates AS (
  SELECT cutoff, ano, mes, count(*) AS respondents, count_if(ill) AS symptomatic, count_if(well) AS not_symptomatic,
         count_if(ill) / nullif(count_if(ill OR well), 0) AS rate
  FROM known GROUP BY ALL
)
SELECT *, rate - lag(rate) OVER (PARTITION BY ano, mes ORDER BY cutoff) AS change FROM rates
