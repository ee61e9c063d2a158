SELECT 'situacao_domicilio' AS column_name, 20 AS max_chars, CAST(count(*) FILTER (WHERE length(situacao_domicilio) > 20) AS BIGINT) AS too_long, CAST(max(length(situacao_domicilio)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'sexo' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(sexo) > 15) AS BIGINT) AS too_long, CAST(max(length(sexo)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'escolaridade' AS column_name, 40 AS max_chars, CAST(count(*) FILTER (WHERE length(escolaridade) > 40) AS BIGINT) AS too_long, CAST(max(length(escolaridade)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'faixa_idade' AS column_name, 10 AS max_chars, CAST(count(*) FILTER (WHERE length(faixa_idade) > 10) AS BIGINT) AS too_long, CAST(max(length(faixa_idade)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'febre' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(febre) > 15) AS BIGINT) AS too_long, CAST(max(length(febre)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'tosse' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(tosse) > 15) AS BIGINT) AS too_long, CAST(max(length(tosse)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'dificuldade_respirar' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(dificuldade_respirar) > 15) AS BIGINT) AS too_long, CAST(max(length(dificuldade_respirar)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'perda_olfato_paladar' AS column_name, 20 AS max_chars, CAST(count(*) FILTER (WHERE length(perda_olfato_paladar) > 20) AS BIGINT) AS too_long, CAST(max(length(perda_olfato_paladar)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'fadiga' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(fadiga) > 15) AS BIGINT) AS too_long, CAST(max(length(fadiga)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'procurou_atendimento' AS column_name, 30 AS max_chars, CAST(count(*) FILTER (WHERE length(procurou_atendimento) > 30) AS BIGINT) AS too_long, CAST(max(length(procurou_atendimento)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'atendimento_sus_hospital' AS column_name, 30 AS max_chars, CAST(count(*) FILTER (WHERE length(atendimento_sus_hospital) > 30) AS BIGINT) AS too_long, CAST(max(length(atendimento_sus_hospital)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'atendimento_priv_hospital' AS column_name, 30 AS max_chars, CAST(count(*) FILTER (WHERE length(atendimento_priv_hospital) > 30) AS BIGINT) AS too_long, CAST(max(length(atendimento_priv_hospital)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'internacao' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(internacao) > 15) AS BIGINT) AS too_long, CAST(max(length(internacao)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'sedado_entubado' AS column_name, 15 AS max_chars, CAST(count(*) FILTER (WHERE length(sedado_entubado) > 15) AS BIGINT) AS too_long, CAST(max(length(sedado_entubado)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'auxilio_emergencial' AS column_name, 20 AS max_chars, CAST(count(*) FILTER (WHERE length(auxilio_emergencial) > 20) AS BIGINT) AS too_long, CAST(max(length(auxilio_emergencial)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'seguro_desemprego' AS column_name, 20 AS max_chars, CAST(count(*) FILTER (WHERE length(seguro_desemprego) > 20) AS BIGINT) AS too_long, CAST(max(length(seguro_desemprego)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'bolsa_familia' AS column_name, 20 AS max_chars, CAST(count(*) FILTER (WHERE length(bolsa_familia) > 20) AS BIGINT) AS too_long, CAST(max(length(bolsa_familia)) AS INTEGER) AS longest FROM curated_answers
UNION ALL
SELECT 'uf_sigla' AS column_name, 2 AS max_chars, CAST(count(*) FILTER (WHERE length(uf_sigla) > 2) AS BIGINT) AS too_long, CAST(max(length(uf_sigla)) AS INTEGER) AS longest FROM curated_answers
