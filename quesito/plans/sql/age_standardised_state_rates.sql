WITH answers AS (
  SELECT *, coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false)
            OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false) AS ill
  FROM curated_answers WHERE sexo IS NOT NULL AND faixa_idade IS NOT NULL
),
rest AS (
  SELECT * FROM answers WHERE ill OR (febre = 'Não' AND tosse = 'Não' AND dificuldade_respirar = 'Não' AND perda_olfato_paladar = 'Não' AND fadiga = 'Não')
),
weights AS (SELECT sexo, faixa_idade, count(*) / (SELECT count(*) FROM rest) AS weight FROM rest GROUP BY ALL),
cells AS (SELECT ano, mes, uf_sigla, sexo, faixa_idade, count(*) AS n, count_if(ill) AS ill FROM rest GROUP BY ALL)
SELECT ano, mes, uf_sigla, CAST(sum(n) AS BIGINT) AS responses, sum(ill) / sum(n) AS crude_rate,
       sum(weight * ill / n) / sum(weight) AS adjusted_rate, sum(weight) AS coverage
FROM cells JOIN weights USING (sexo, faixa_idade) GROUP BY ALL
