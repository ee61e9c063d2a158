WITH s AS (SELECT ano, mes, uf_sigla, CAST(count(*) AS BIGINT) AS responses,
             CAST(count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Sim', false)) AS BIGINT) AS aid
           FROM curated_answers WHERE uf_sigla IS NOT NULL GROUP BY ano, mes, uf_sigla),
r AS (SELECT *, CAST(aid AS DOUBLE) / responses AS rate FROM s),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY ano, mes ORDER BY rate DESC, uf_sigla ASC) AS INTEGER) AS rank FROM r)
SELECT ano, mes, rank, uf_sigla, responses, aid, rate FROM k WHERE rank <= 5
