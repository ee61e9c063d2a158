WITH src AS (SELECT *, (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false)) AS symptomatic FROM curated_answers)
SELECT ano, mes, uf_sigla, symptomatic, 'procurou_atendimento' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) + count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Sim', false)) + count(*) FILTER (WHERE coalesce(procurou_atendimento = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla, symptomatic
UNION ALL
SELECT ano, mes, uf_sigla, symptomatic, 'atendimento_sus_hospital' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) + count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) + count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla, symptomatic
UNION ALL
SELECT ano, mes, uf_sigla, symptomatic, 'atendimento_priv_hospital' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) + count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) + count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla, symptomatic
UNION ALL
SELECT ano, mes, uf_sigla, symptomatic, 'internacao' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(internacao = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(internacao = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(internacao = 'Sim', false)) + count(*) FILTER (WHERE coalesce(internacao = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(internacao = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(internacao = 'Sim', false)) + count(*) FILTER (WHERE coalesce(internacao = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla, symptomatic
UNION ALL
SELECT ano, mes, uf_sigla, symptomatic, 'sedado_entubado' AS measure, CAST(count(*) AS BIGINT) AS responses, CAST(count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) AS BIGINT) AS yes, CAST(count(*) FILTER (WHERE coalesce(sedado_entubado = 'Não', false)) AS BIGINT) AS no, CASE WHEN (count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) + count(*) FILTER (WHERE coalesce(sedado_entubado = 'Não', false))) = 0 THEN NULL ELSE CAST(count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) AS DOUBLE) / (count(*) FILTER (WHERE coalesce(sedado_entubado = 'Sim', false)) + count(*) FILTER (WHERE coalesce(sedado_entubado = 'Não', false))) END AS rate FROM src GROUP BY ano, mes, uf_sigla, symptomatic
