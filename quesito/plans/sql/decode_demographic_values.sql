WITH v AS (
SELECT 'V1022' AS variable, V1022 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY V1022
UNION ALL
SELECT 'A003' AS variable, A003 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY A003
UNION ALL
SELECT 'A005' AS variable, A005 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY A005
)
SELECT v.variable, v.raw_value, c.label, v.rows
FROM v LEFT JOIN codebook c ON c.variable = v.variable AND c.code = v.raw_value
