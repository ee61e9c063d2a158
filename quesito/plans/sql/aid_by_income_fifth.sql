WITH kept AS (
  SELECT *, coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
            OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM (SELECT * EXCLUDE (Ano), try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
               try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers)
  WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UPA, V1008, A001, ano, mes ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
),
homes AS (
  SELECT ano, mes, UPA, V1008, sum(CASE WHEN regexp_full_match(C01012, '[0-9]{1,15}') THEN CAST(C01012 AS BIGINT) ELSE 0 END)::DOUBLE / count(*) AS income,
         bool_or(coalesce(D0051 = '1', false)) AS aid, bool_or(coalesce(D0051 = '2', false)) AS no_aid
  FROM kept GROUP BY ALL
),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY ano, mes ORDER BY income) - 1 AS lower, count(*) OVER (PARTITION BY ano, mes) AS n FROM homes
)
SELECT ano, mes, CAST(1 + 5 * lower // n AS INTEGER) AS fifth, count(*) AS households, max(income) AS top_income,
       count_if(aid) AS with_aid, count_if(no_aid AND NOT aid) AS without_aid, count_if(aid) / nullif(count_if(aid OR no_aid), 0) AS aid_rate
FROM ranked GROUP BY ALL
