WITH k AS (SELECT *, ano * 12 + mes - 1 AS idx FROM (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, file_id, line_no, arrived_at, D0051, D0061, D0031,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn_last,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at ASC, file_id ASC, line_no ASC) AS rn_first
FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL) WHERE rn_last = 1),
h AS (SELECT ano, mes, UPA, V1008, bool_or(coalesce(D0051 = '1', false)) AS aid,
        bool_or(coalesce(D0061 = '1', false)) AS unemp, bool_or(coalesce(D0031 = '1', false)) AS allow
      FROM k GROUP BY ano, mes, UPA, V1008)
SELECT ano, mes, CAST(count(*) AS BIGINT) AS households,
  CAST(count(*) FILTER (WHERE aid) AS BIGINT) AS aid_households,
  CAST(count(*) FILTER (WHERE unemp) AS BIGINT) AS unemployment_households,
  CAST(count(*) FILTER (WHERE allow) AS BIGINT) AS allowance_households
FROM h GROUP BY ano, mes
