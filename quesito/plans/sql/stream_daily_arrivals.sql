SELECT to_timestamp(floor(epoch(arrived_at) / 86400) * 86400) AS window_start, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes,
  CAST(count(*) AS BIGINT) AS rows
FROM raw_answers GROUP BY ALL
