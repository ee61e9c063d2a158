SELECT ano, mes, coalesce(auxilio_emergencial = 'Sim', false) AS aid, coalesce(seguro_desemprego = 'Sim', false) AS unemployment,
  coalesce(bolsa_familia = 'Sim', false) AS allowance, CAST(count(*) AS BIGINT) AS responses
FROM curated_answers GROUP BY ALL
