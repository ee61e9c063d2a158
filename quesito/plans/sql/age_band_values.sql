SELECT raw_value, age, CASE WHEN age IS NULL THEN NULL WHEN age < 15 THEN '0-14' WHEN age < 25 THEN '15-24' WHEN age < 40 THEN '25-39' WHEN age < 60 THEN '40-59' ELSE '60+' END AS faixa_idade, rows
FROM (SELECT A002 AS raw_value, CASE WHEN regexp_matches(A002, '^ *[+-]?[0-9]+(\.[0-9]*)? *$') THEN TRY_CAST(regexp_extract(A002, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS age, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY A002)
