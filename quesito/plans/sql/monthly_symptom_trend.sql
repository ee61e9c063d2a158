WITH s AS (SELECT uf_sigla, ano, mes, ano * 12 + mes - 1 AS idx, CAST(count(*) AS BIGINT) AS responses,
             CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS BIGINT) AS symptomatic,
             CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS DOUBLE) / count(*) AS rate
           FROM curated_answers GROUP BY uf_sigla, ano, mes)
SELECT a.uf_sigla, a.ano, a.mes, a.responses, a.symptomatic, a.rate, b.rate AS prev_rate, a.rate - b.rate AS change
FROM s a LEFT JOIN s b ON a.uf_sigla IS NOT DISTINCT FROM b.uf_sigla AND b.idx = a.idx - 1
