SELECT ano, mes, faixa_idade, CAST(count(*) AS BIGINT) AS admitted,
  CAST(count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) AS BIGINT) AS intubated,
  CAST(count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) AS DOUBLE) / count(*) AS rate
FROM curated_answers WHERE coalesce(internacao = 'Sim', false) GROUP BY ano, mes, faixa_idade
