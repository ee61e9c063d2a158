WITH p AS (SELECT TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, trim(V1013) AS v FROM raw_answers)
SELECT ano, mes, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(v, '^[0-9]+$') AND TRY_CAST(v AS INTEGER) = mes, false)) AS BIGINT) AS mismatched,
  CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE NOT coalesce(regexp_matches(v, '^[0-9]+$') AND TRY_CAST(v AS INTEGER) = mes, false)) AS DOUBLE) / (count(*)) END AS share
FROM p GROUP BY ano, mes
