WITH p AS (SELECT TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, arrived_at FROM raw_answers),
l AS (SELECT ano, mes, CAST(floor((epoch(arrived_at) - epoch(make_timestamptz(CAST((ano * 12 + mes) // 12 AS BIGINT), CAST((ano * 12 + mes) % 12 + 1 AS BIGINT), 1, 0, 0, 0, 'UTC'))) / 86400) AS INTEGER) AS lag FROM p)
SELECT ano, mes,
  CASE WHEN lag < 0 THEN 'early' WHEN lag <= 30 THEN '0-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END AS lag_bucket,
  CAST(count(*) AS BIGINT) AS rows
FROM l GROUP BY ALL
