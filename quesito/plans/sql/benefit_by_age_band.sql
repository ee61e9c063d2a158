WITH src AS (SELECT * FROM curated_answers)
SELECT faixa_idade, 'auxilio_emergencial' AS benefit, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Sim', false)) + count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Sim', false)) + count(*) FILTER (WHERE coalesce(auxilio_emergencial = 'Não', false))) END AS rate FROM src GROUP BY faixa_idade
UNION ALL
SELECT faixa_idade, 'seguro_desemprego' AS benefit, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Sim', false)) + count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Sim', false)) + count(*) FILTER (WHERE coalesce(seguro_desemprego = 'Não', false))) END AS rate FROM src GROUP BY faixa_idade
UNION ALL
SELECT faixa_idade, 'bolsa_familia' AS benefit, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(bolsa_familia = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(bolsa_familia = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(bolsa_familia = 'Sim', false)) + count(*) FILTER (WHERE coalesce(bolsa_familia = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(bolsa_familia = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(bolsa_familia = 'Sim', false)) + count(*) FILTER (WHERE coalesce(bolsa_familia = 'Não', false))) END AS rate FROM src GROUP BY faixa_idade
