WITH src AS (SELECT * FROM curated_answers)
SELECT ano, mes, uf_sigla, 'febre' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(febre = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(febre = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(febre = 'Sim', false)) + count(*) FILTER (WHERE coalesce(febre = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(febre = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(febre = 'Sim', false)) + count(*) FILTER (WHERE coalesce(febre = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT ano, mes, uf_sigla, 'tosse' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(tosse = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(tosse = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(tosse = 'Sim', false)) + count(*) FILTER (WHERE coalesce(tosse = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(tosse = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(tosse = 'Sim', false)) + count(*) FILTER (WHERE coalesce(tosse = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT ano, mes, uf_sigla, 'dificuldade_respirar' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Sim', false)) + count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Sim', false)) + count(*) FILTER (WHERE coalesce(dificuldade_respirar = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT ano, mes, uf_sigla, 'perda_olfato_paladar' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Sim', false)) + count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Sim', false)) + count(*) FILTER (WHERE coalesce(perda_olfato_paladar = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT ano, mes, uf_sigla, 'fadiga' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(fadiga = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(fadiga = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(fadiga = 'Sim', false)) + count(*) FILTER (WHERE coalesce(fadiga = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(fadiga = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(fadiga = 'Sim', false)) + count(*) FILTER (WHERE coalesce(fadiga = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
UNION ALL
SELECT ano, mes, uf_sigla, 'sintomatico' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE (coalesce(febre = 'Não', false) AND coalesce(tosse = 'Não', false) AND coalesce(dificuldade_respirar = 'Não', false) AND coalesce(perda_olfato_paladar = 'Não', false) AND coalesce(fadiga = 'Não', false))) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) + count(*) FILTER (WHERE (coalesce(febre = 'Não', false) AND coalesce(tosse = 'Não', false) AND coalesce(dificuldade_respirar = 'Não', false) AND coalesce(perda_olfato_paladar = 'Não', false) AND coalesce(fadiga = 'Não', false)))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS DOUBLE) / (count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) + count(*) FILTER (WHERE (coalesce(febre = 'Não', false) AND coalesce(tosse = 'Não', false) AND coalesce(dificuldade_respirar = 'Não', false) AND coalesce(perda_olfato_paladar = 'Não', false) AND coalesce(fadiga = 'Não', false)))) END AS rate FROM src GROUP BY ano, mes, uf_sigla
