SELECT uf_sigla, CAST(count(*) AS BIGINT) AS sought,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS BIGINT) AS public,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS BIGINT) AS private,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false) AND coalesce(atendimento_priv_hospital = 'Sim', false)) AS BIGINT) AS both,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS DOUBLE) / count(*) AS public_share,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS DOUBLE) / count(*) AS private_share
FROM curated_answers WHERE coalesce(procurou_atendimento = 'Sim', false) GROUP BY uf_sigla
