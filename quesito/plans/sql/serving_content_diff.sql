SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla,
       count_if(side = 'curated') AS curated_copies, count_if(side = 'serving') AS serving_copies
FROM (SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla, 'curated' AS side FROM curated_answers
      UNION ALL SELECT situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla, 'serving' FROM serving_rows)
GROUP BY situacao_domicilio, sexo, escolaridade, faixa_idade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia, ano, mes, uf_sigla
HAVING count_if(side = 'curated') <> count_if(side = 'serving')
