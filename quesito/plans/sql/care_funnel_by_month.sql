SELECT ano, mes, CAST(count(*) AS BIGINT) AS responses,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS BIGINT) AS symptomatic,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) AND coalesce(procurou_atendimento = 'Sim', false)) AS BIGINT) AS sought,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) AND coalesce(procurou_atendimento = 'Sim', false) AND (coalesce(atendimento_sus_hospital = 'Sim', false) OR coalesce(atendimento_priv_hospital = 'Sim', false))) AS BIGINT) AS hospital,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) AND coalesce(procurou_atendimento = 'Sim', false) AND (coalesce(atendimento_sus_hospital = 'Sim', false) OR coalesce(atendimento_priv_hospital = 'Sim', false)) AND coalesce(internacao = 'Sim', false)) AS BIGINT) AS admitted,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) AND coalesce(procurou_atendimento = 'Sim', false) AND (coalesce(atendimento_sus_hospital = 'Sim', false) OR coalesce(atendimento_priv_hospital = 'Sim', false)) AND coalesce(internacao = 'Sim', false) AND coalesce(sedado_entubado = 'Sim', false)) AS BIGINT) AS intubated
FROM curated_answers GROUP BY ano, mes
