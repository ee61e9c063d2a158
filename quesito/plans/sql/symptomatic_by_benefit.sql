WITH u AS (
SELECT ano, mes, 'auxilio_emergencial' AS benefit, auxilio_emergencial AS answer, * EXCLUDE (ano, mes) FROM curated_answers
UNION ALL
SELECT ano, mes, 'seguro_desemprego' AS benefit, seguro_desemprego AS answer, * EXCLUDE (ano, mes) FROM curated_answers
UNION ALL
SELECT ano, mes, 'bolsa_familia' AS benefit, bolsa_familia AS answer, * EXCLUDE (ano, mes) FROM curated_answers
)
SELECT ano, mes, benefit, answer, CAST(count(*) AS BIGINT) AS responses,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS BIGINT) AS symptomatic,
  CAST(count(*) FILTER (WHERE (coalesce(febre = 'Sim', false) OR coalesce(tosse = 'Sim', false) OR coalesce(dificuldade_respirar = 'Sim', false) OR coalesce(perda_olfato_paladar = 'Sim', false) OR coalesce(fadiga = 'Sim', false))) AS DOUBLE) / count(*) AS rate
FROM u GROUP BY ano, mes, benefit, answer
