WITH u AS (
SELECT ano, mes, 'auxilio_emergencial' AS benefit, auxilio_emergencial AS answer, * EXCLUDE (ano, mes) FROM curated_answers
UNION ALL
SELECT ano, mes, 'seguro_desemprego' AS benefit, seguro_desemprego AS answer, * EXCLUDE (ano, mes) FROM curated_answers
UNION ALL
SELECT ano, mes, 'bolsa_familia' AS benefit, bolsa_familia AS answer, * EXCLUDE (ano, mes) FROM curated_answers
)
SELECT ano, mes, benefit, answer, CAST(count(*) AS BIGINT) AS responses,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_sus_hospital = 'Sim', false)) AS BIGINT) AS sus_hospital,
  CAST(count(*) FILTER (WHERE coalesce(atendimento_priv_hospital = 'Sim', false)) AS BIGINT) AS priv_hospital,
  CAST(count(*) FILTER (WHERE coalesce(internacao = 'Sim', false)) AS BIGINT) AS admitted
FROM u GROUP BY ano, mes, benefit, answer
