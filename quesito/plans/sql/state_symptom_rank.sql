WITH s AS (SELECT ano, mes, uf_sigla, CAST(count(*) AS BIGINT) AS responses,
             CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS BIGINT) AS symptomatic,
             CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS DOUBLE) / count(*) AS rate
           FROM curated_answers WHERE uf_sigla IS NOT NULL GROUP BY ano, mes, uf_sigla)
SELECT *, CAST(rank() OVER (PARTITION BY ano, mes ORDER BY rate DESC) AS INTEGER) AS rank FROM s
