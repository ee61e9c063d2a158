WITH p AS (SELECT file_id, line_no, source_file, arrived_at, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers),
l AS (SELECT *, CAST(floor((epoch(arrived_at) - epoch(make_timestamptz(CAST((ano * 12 + mes) // 12 AS BIGINT), CAST((ano * 12 + mes) % 12 + 1 AS BIGINT), 1, 0, 0, 0, 'UTC'))) / 86400) AS INTEGER) AS lag_days FROM p)
SELECT file_id, line_no, source_file, arrived_at, ano, mes, lag_days FROM l WHERE lag_days > 60
