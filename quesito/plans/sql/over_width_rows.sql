SELECT * FROM (SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla, CASE WHEN length(situacao_domicilio) > 20 THEN 'situacao_domicilio' WHEN length(sexo) > 15 THEN 'sexo' WHEN length(escolaridade) > 40 THEN 'escolaridade' WHEN length(faixa_idade) > 10 THEN 'faixa_idade' WHEN length(febre) > 15 THEN 'febre' WHEN length(tosse) > 15 THEN 'tosse' WHEN length(dificuldade_respirar) > 15 THEN 'dificuldade_respirar' WHEN length(perda_olfato_paladar) > 20 THEN 'perda_olfato_paladar' WHEN length(fadiga) > 15 THEN 'fadiga' WHEN length(procurou_atendimento) > 30 THEN 'procurou_atendimento' WHEN length(atendimento_sus_hospital) > 30 THEN 'atendimento_sus_hospital' WHEN length(atendimento_priv_hospital) > 30 THEN 'atendimento_priv_hospital' WHEN length(internacao) > 15 THEN 'internacao' WHEN length(sedado_entubado) > 15 THEN 'sedado_entubado' WHEN length(auxilio_emergencial) > 20 THEN 'auxilio_emergencial' WHEN length(seguro_desemprego) > 20 THEN 'seguro_desemprego' WHEN length(bolsa_familia) > 20 THEN 'bolsa_familia' WHEN length(uf_sigla) > 2 THEN 'uf_sigla' END AS failed_column FROM curated_answers) WHERE failed_column IS NOT NULL
