SELECT UPA, V1008, A001, ano, mes, file_id, line_no, arrived_at FROM (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, file_id, line_no, arrived_at,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn_last,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at ASC, file_id ASC, line_no ASC) AS rn_first
FROM raw_answers) WHERE rn_last = 1
