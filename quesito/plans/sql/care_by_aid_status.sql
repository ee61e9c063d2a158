SELECT ano, mes, auxilio_emergencial, CAST(count(*) AS BIGINT) AS symptomatic,
  CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS BIGINT) AS sought,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS BIGINT) AS public,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS BIGINT) AS private,
  CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS DOUBLE) / count(*) AS sought_rate
FROM curated_answers WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) GROUP BY ano, mes, auxilio_emergencial
