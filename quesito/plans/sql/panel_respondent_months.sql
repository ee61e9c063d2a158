WITH p AS (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) * 12 + TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) - 1 AS idx FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL)
SELECT UPA, V1008, A001, CAST(count(DISTINCT idx) AS BIGINT) AS months,
  CAST(min(idx) // 12 AS INTEGER) AS first_ano, CAST(min(idx) % 12 + 1 AS INTEGER) AS first_mes,
  CAST(max(idx) // 12 AS INTEGER) AS last_ano, CAST(max(idx) % 12 + 1 AS INTEGER) AS last_mes,
  CAST(count(*) AS BIGINT) AS rows, count(DISTINCT idx) = max(idx) - min(idx) + 1 AS consecutive
FROM p GROUP BY UPA, V1008, A001
