SELECT ano, mes, uf_sigla, CAST(count(*) AS BIGINT) AS rows FROM curated_answers GROUP BY ano, mes, uf_sigla
