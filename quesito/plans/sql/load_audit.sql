SELECT ano, mes, CAST(count(*) AS BIGINT) AS rows, false AS is_total FROM curated_answers GROUP BY ano, mes
UNION ALL
SELECT CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT), true FROM curated_answers
