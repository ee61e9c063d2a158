WITH kept AS (
  SELECT *, coalesce(B0011 = '1', false) OR coalesce(B0012 = '1', false) OR coalesce(B0014 = '1', false)
            OR coalesce(B00111 = '1', false) OR coalesce(B0019 = '1', false) AS ill,
         coalesce(B0011 = '2' AND B0012 = '2' AND B0014 = '2' AND B00111 = '2' AND B0019 = '2', false) AS well
  FROM (SELECT * EXCLUDE (Ano), try_cast(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano,
               try_cast(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes FROM raw_answers)
  WHERE UPA IS NOT NULL AND V1008 IS NOT NULL AND A001 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY UPA, V1008, A001, ano, mes ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
),
followed AS (
  SELECT a.ano, a.mes, b.ill AS new_case,
         EXISTS (SELECT 1 FROM kept m WHERE m.UPA = a.UPA AND m.V1008 = a.V1008 AND m.ano = a.ano AND m.mes = a.mes AND m.ill) AS exposed
  FROM kept a JOIN kept b ON a.UPA = b.UPA AND a.V1008 = b.V1008 AND a.A001 = b.A001 AND b.ano * 12 + b.mes = a.ano * 12 + a.mes + 1
  WHERE a.well AND (b.ill OR b.well)
)
SELECT ano, mes, count_if(exposed) AS exposed, count_if(exposed AND new_case) AS exposed_cases, count_if(NOT exposed) AS unexposed,
       count_if(NOT exposed AND new_case) AS unexposed_cases,
       (count_if(exposed AND new_case) / nullif(count_if(exposed), 0))
       / nullif(count_if(NOT exposed AND new_case) / nullif(count_if(NOT exposed), 0), 0) AS risk_ratio
FROM followed GROUP BY ALL
