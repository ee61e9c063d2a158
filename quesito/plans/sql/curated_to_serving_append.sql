SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla FROM serving_rows
UNION ALL
SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla FROM curated_answers WHERE coalesce(length(situacao_domicilio) <= 20, true) AND coalesce(length(sexo) <= 15, true) AND coalesce(length(escolaridade) <= 40, true) AND coalesce(length(faixa_idade) <= 10, true) AND coalesce(length(febre) <= 15, true) AND coalesce(length(tosse) <= 15, true) AND coalesce(length(dificuldade_respirar) <= 15, true) AND coalesce(length(perda_olfato_paladar) <= 20, true) AND coalesce(length(fadiga) <= 15, true) AND coalesce(length(procurou_atendimento) <= 30, true) AND coalesce(length(atendimento_sus_hospital) <= 30, true) AND coalesce(length(atendimento_priv_hospital) <= 30, true) AND coalesce(length(internacao) <= 15, true) AND coalesce(length(sedado_entubado) <= 15, true) AND coalesce(length(auxilio_emergencial) <= 20, true) AND coalesce(length(seguro_desemprego) <= 20, true) AND coalesce(length(bolsa_familia) <= 20, true) AND coalesce(length(uf_sigla) <= 2, true)
