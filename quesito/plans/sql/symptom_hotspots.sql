WITH kept AS (
  SELECT *, coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
            OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM (SELECT * EXCLUDE (Ano), try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
               try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers)
  WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UPA, V1008, A001, ano, mes ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
),
units AS (
  SELECT ano, mes, UPA, count(*) AS respondents, CAST(count_if(ill) AS BIGINT) AS symptomatic FROM kept WHERE ill OR well GROUP BY ALL
),
rates AS (
  SELECT *, sum(symptomatic) OVER (PARTITION BY ano, mes) / sum(respondents) OVER (PARTITION BY ano, mes) AS r FROM units
),
terms AS (
  SELECT *, unnest(generate_series(symptomatic, respondents)) AS i FROM rates WHERE symptomatic > 0 AND r < 1
),
tails AS (
  SELECT ano, mes, UPA, sum(exp(lgamma(respondents + 1) - CASE WHEN i > 0 THEN lgamma(i + 1) ELSE 0 END
                                - CASE WHEN i < respondents THEN lgamma(respondents - i + 1) ELSE 0 END
                                + i * ln(r) + (respondents - i) * ln(1 - r))) AS p
  FROM terms GROUP BY ALL
),
tested AS (
  SELECT u.*, least(1, coalesce(p, 1)) AS p_value
  FROM rates u LEFT JOIN tails t ON u.ano IS NOT DISTINCT FROM t.ano AND u.mes IS NOT DISTINCT FROM t.mes AND u.UPA = t.UPA
),
ranked AS (
  SELECT *, p_value * count(*) OVER (PARTITION BY ano, mes)
            / count(*) OVER (PARTITION BY ano, mes ORDER BY p_value RANGE UNBOUNDED PRECEDING) AS alarms
  FROM tested
)
SELECT ano, mes, UPA, respondents, symptomatic, respondents * r AS expected, p_value,
       min(alarms) OVER (PARTITION BY ano, mes ORDER BY p_value DESC RANGE UNBOUNDED PRECEDING) AS q_value
FROM ranked
