WITH k AS (SELECT *, ano * 12 + mes - 1 AS idx FROM (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, file_id, line_no, arrived_at, A003, UF,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn_last,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at ASC, file_id ASC, line_no ASC) AS rn_first
FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL) WHERE rn_last = 1)
SELECT UPA, V1008, A001, CAST(count(*) AS BIGINT) AS months, CAST(count(DISTINCT A003) AS BIGINT) AS sex_values,
  CAST(count(DISTINCT UF) AS BIGINT) AS state_values
FROM k GROUP BY UPA, V1008, A001
HAVING count(*) >= 2 AND (count(DISTINCT A003) > 1 OR count(DISTINCT UF) > 1)
