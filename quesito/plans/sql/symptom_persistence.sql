WITH k AS (SELECT * FROM (SELECT *, ano * 12 + mes - 1 AS idx FROM (SELECT UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, file_id, line_no, arrived_at, B0011, UF,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at DESC, file_id DESC, line_no DESC) AS rn_last,
  row_number() OVER (PARTITION BY UPA, V1008, A001, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER), TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) ORDER BY arrived_at ASC, file_id ASC, line_no ASC) AS rn_first
FROM raw_answers WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL) WHERE rn_last = 1) WHERE B0011 = '1'),
f AS (SELECT a.ano, a.mes, c.label AS uf_sigla,
        EXISTS (SELECT 1 FROM k b WHERE b.UPA = a.UPA AND b.V1008 = a.V1008 AND b.A001 = a.A001 AND b.idx = a.idx + 1) AS persists
      FROM k a LEFT JOIN codebook c ON c.variable = 'UF' AND c.code = a.UF)
SELECT ano, mes, uf_sigla, CAST(count(*) AS BIGINT) AS fever_respondents,
  CAST(count(*) FILTER (WHERE persists) AS BIGINT) AS persisting,
  CAST(count(*) FILTER (WHERE persists) AS DOUBLE) / count(*) AS share
FROM f GROUP BY ALL
