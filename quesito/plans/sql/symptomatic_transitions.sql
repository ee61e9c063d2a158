WITH k AS (SELECT UPA, V1008, A001, ano, mes, idx, (coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false) OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false)) AS sym FROM (SELECT *, ano * 12 + mes - 1 AS idx FROM (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, file_id, line_no, arrived_at, B0011, B0012, B0014, B00111, B0019,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn_last,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at ASC, file_id ASC, line_no ASC) AS rn_first
FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL) WHERE rn_last = 1))
SELECT a.ano, a.mes, a.sym AS from_symptomatic, b.sym AS to_symptomatic, CAST(count(*) AS BIGINT) AS respondents
FROM k a JOIN k b ON a.UPA = b.UPA AND a.V1008 = b.V1008 AND a.A001 = b.A001 AND b.idx = a.idx + 1
GROUP BY ALL
