WITH step1 AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5 THEN escolaridade END AS escolaridade) FROM curated_answers
),
step2 AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5 THEN situacao_domicilio END AS situacao_domicilio) FROM step1
),
step3 AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5 THEN faixa_idade END AS faixa_idade) FROM step2
),
step4 AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5 THEN sexo END AS sexo) FROM step3
),
step5 AS (
  SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5 THEN uf_sigla END AS uf_sigla) FROM step4
)
SELECT * FROM step5 QUALIFY count(*) OVER (PARTITION BY ano, mes, escolaridade, situacao_domicilio, faixa_idade, sexo, uf_sigla) >= 5
