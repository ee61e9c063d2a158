SELECT 'state' AS level, ano, mes, uf_sigla, CAST(count(*) AS BIGINT) AS responses FROM curated_answers GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT 'month', ano, mes, CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT 'all', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM curated_answers
