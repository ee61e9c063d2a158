WITH c AS (SELECT situacao_domicilio, sexo, escolaridade, CAST(count(*) AS BIGINT) AS responses
           FROM curated_answers GROUP BY ALL)
SELECT *, CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY situacao_domicilio, sexo) AS share FROM c
