SELECT file_id, source_file, ano, mes, (ano IS NOT NULL AND mes IS NOT NULL) AS has_period
FROM (SELECT file_id, source_file, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM landed_files)
