SELECT ano, mes, situacao_domicilio, CAST(count(*) AS BIGINT) AS symptomatic,
  CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS BIGINT) AS sought_yes,
  CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false)) AS BIGINT) AS sought_no,
  CASE WHEN (count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) + count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) + count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false))) END AS rate
FROM curated_answers WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) GROUP BY ano, mes, situacao_domicilio
