SELECT ano, mes, 'uf_sigla' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE uf_sigla IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE uf_sigla IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'situacao_domicilio' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE situacao_domicilio IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE situacao_domicilio IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'sexo' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sexo IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE sexo IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'escolaridade' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE escolaridade IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE escolaridade IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'faixa_idade' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE faixa_idade IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE faixa_idade IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'febre' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE febre IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE febre IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'tosse' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE tosse IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE tosse IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'dificuldade_respirar' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dificuldade_respirar IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE dificuldade_respirar IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'perda_olfato_paladar' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE perda_olfato_paladar IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE perda_olfato_paladar IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'fadiga' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE fadiga IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE fadiga IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'procurou_atendimento' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE procurou_atendimento IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE procurou_atendimento IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'atendimento_sus_hospital' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE atendimento_sus_hospital IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE atendimento_sus_hospital IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'atendimento_priv_hospital' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE atendimento_priv_hospital IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE atendimento_priv_hospital IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'internacao' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE internacao IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE internacao IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'sedado_entubado' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sedado_entubado IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE sedado_entubado IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'auxilio_emergencial' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE auxilio_emergencial IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE auxilio_emergencial IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'seguro_desemprego' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE seguro_desemprego IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE seguro_desemprego IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT ano, mes, 'bolsa_familia' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bolsa_familia IS NULL) AS BIGINT) AS nulls, CAST(count(*) FILTER (WHERE bolsa_familia IS NULL) AS DOUBLE) / count(*) AS null_share FROM curated_answers GROUP BY ano, mes
