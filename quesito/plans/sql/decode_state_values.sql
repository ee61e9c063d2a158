SELECT v.raw_value, c.label AS uf_sigla, v.rows
FROM (SELECT UF AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_answers GROUP BY UF) v
LEFT JOIN codebook c ON c.variable = 'UF' AND c.code = v.raw_value
