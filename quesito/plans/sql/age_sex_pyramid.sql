WITH c AS (SELECT ano, mes, faixa_idade, sexo, CAST(count(*) AS BIGINT) AS responses
           FROM curated_answers GROUP BY ALL)
SELECT *, CAST(responses AS DOUBLE) / sum(responses) OVER (PARTITION BY ano, mes) AS month_share FROM c
