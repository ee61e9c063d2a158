WITH c AS (SELECT ano, mes, count(*) AS n FROM curated_answers GROUP BY ano, mes),
s AS (SELECT ano, mes, count(*) AS n FROM serving_rows GROUP BY ano, mes),
j AS (SELECT coalesce(c.ano, s.ano) AS ano, coalesce(c.mes, s.mes) AS mes,
        CAST(coalesce(c.n, 0) AS BIGINT) AS curated_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS serving_rows
      FROM c FULL OUTER JOIN s ON c.ano IS NOT DISTINCT FROM s.ano AND c.mes IS NOT DISTINCT FROM s.mes)
SELECT ano, mes, curated_rows, serving_rows, serving_rows - curated_rows AS difference,
  CASE WHEN serving_rows = curated_rows THEN 'match' WHEN serving_rows = 0 THEN 'missing'
       WHEN serving_rows > curated_rows THEN 'extra' ELSE 'partial' END AS status
FROM j
