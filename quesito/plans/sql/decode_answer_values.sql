WITH v AS (
SELECT 'B0011' AS variable, B0011 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0011
UNION ALL
SELECT 'B0012' AS variable, B0012 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0012
UNION ALL
SELECT 'B0014' AS variable, B0014 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0014
UNION ALL
SELECT 'B00111' AS variable, B00111 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B00111
UNION ALL
SELECT 'B0019' AS variable, B0019 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0019
UNION ALL
SELECT 'B002' AS variable, B002 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B002
UNION ALL
SELECT 'B0043' AS variable, B0043 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0043
UNION ALL
SELECT 'B0046' AS variable, B0046 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B0046
UNION ALL
SELECT 'B005' AS variable, B005 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B005
UNION ALL
SELECT 'B006' AS variable, B006 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY B006
UNION ALL
SELECT 'D0051' AS variable, D0051 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY D0051
UNION ALL
SELECT 'D0061' AS variable, D0061 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY D0061
UNION ALL
SELECT 'D0031' AS variable, D0031 AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY D0031
), t AS (SELECT DISTINCT variable, target_column FROM codebook)
SELECT v.variable, t.target_column, v.raw_value, c.label, v.rows
FROM v LEFT JOIN codebook c ON c.variable = v.variable AND c.code = v.raw_value
LEFT JOIN t ON t.variable = v.variable
