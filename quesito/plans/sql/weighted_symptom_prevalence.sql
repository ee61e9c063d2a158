WITH kept AS (
  SELECT *, coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
            OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM (SELECT * EXCLUDE (Ano), try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
               try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers)
  WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UPA, V1008, A001, ano, mes ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
),
answers AS (
  SELECT ano, mes, label AS uf_sigla, Estrato, UPA, CAST(V1032 AS DOUBLE) AS w, CAST(ill AS INTEGER) AS y
  FROM kept LEFT JOIN (SELECT code, label FROM codebook WHERE variable = 'UF') ON UF = code
  WHERE Estrato IS NOT NULL AND regexp_full_match(V1032, '[0-9]+(\.[0-9]+)?') AND (ill OR well)
),
groups AS (
  SELECT ano, mes, uf_sigla, count(*) AS responses, sum(w) AS population, sum(w * y) AS symptomatic,
         CASE WHEN sum(w) > 0 THEN sum(w * y) / sum(w) END AS rate
  FROM answers GROUP BY ALL
),
units AS (
  SELECT a.ano, a.mes, a.uf_sigla, Estrato, UPA, sum(w * (y - rate) / population) AS z
  FROM answers a JOIN groups g ON a.ano IS NOT DISTINCT FROM g.ano AND a.mes IS NOT DISTINCT FROM g.mes AND a.uf_sigla IS NOT DISTINCT FROM g.uf_sigla
  WHERE population > 0 GROUP BY ALL
),
strata AS (SELECT ano, mes, uf_sigla, Estrato, count(*) * var_samp(z) AS v FROM units GROUP BY ALL HAVING count(*) > 1),
errors AS (SELECT ano, mes, uf_sigla, sqrt(sum(v)) AS e FROM strata GROUP BY ALL)
SELECT g.*, CASE WHEN e < 1e-12 THEN 0 ELSE e END AS std_error
FROM groups g LEFT JOIN errors e ON g.ano IS NOT DISTINCT FROM e.ano AND g.mes IS NOT DISTINCT FROM e.mes AND g.uf_sigla IS NOT DISTINCT FROM e.uf_sigla
