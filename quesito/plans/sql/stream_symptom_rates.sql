WITH kept AS (
  SELECT *, coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
            OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM (SELECT * EXCLUDE (Ano), try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
               try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers)
  WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UPA, V1008, A001, ano, mes ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT ano, mes, label AS uf_sigla, count(*) AS respondents, count_if(ill) AS symptomatic, count_if(well) AS not_symptomatic,
       count_if(ill) / nullif(count_if(ill OR well), 0) AS rate
FROM kept LEFT JOIN (SELECT code, label FROM codebook WHERE variable = 'UF') ON UF = code
GROUP BY ALL
