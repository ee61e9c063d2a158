WITH l AS (
SELECT r.file_id, r.line_no, TRY_CAST(regexp_extract(r.source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(r.source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes,
  c0.label AS uf_sigla,
  c1.label AS situacao_domicilio,
  c2.label AS sexo,
  c3.label AS escolaridade,
  c4.label AS febre,
  c5.label AS tosse,
  c6.label AS dificuldade_respirar,
  c7.label AS perda_olfato_paladar,
  c8.label AS fadiga,
  c9.label AS procurou_atendimento,
  c10.label AS atendimento_sus_hospital,
  c11.label AS atendimento_priv_hospital,
  c12.label AS internacao,
  c13.label AS sedado_entubado,
  c14.label AS auxilio_emergencial,
  c15.label AS seguro_desemprego,
  c16.label AS bolsa_familia,
  CASE WHEN r.__age IS NULL THEN NULL WHEN r.__age < 15 THEN '0-14' WHEN r.__age < 25 THEN '15-24' WHEN r.__age < 40 THEN '25-39' WHEN r.__age < 60 THEN '40-59' ELSE '60+' END AS faixa_idade
FROM (SELECT *, CASE WHEN regexp_matches(A002, '^ *[+-]?[0-9]+(\.[0-9]*)? *$') THEN TRY_CAST(regexp_extract(A002, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS __age FROM raw_answers) r
LEFT JOIN codebook c0 ON c0.variable = 'UF' AND c0.target_column = 'uf_sigla' AND c0.code = r.UF
LEFT JOIN codebook c1 ON c1.variable = 'V1022' AND c1.target_column = 'situacao_domicilio' AND c1.code = r.V1022
LEFT JOIN codebook c2 ON c2.variable = 'A003' AND c2.target_column = 'sexo' AND c2.code = r.A003
LEFT JOIN codebook c3 ON c3.variable = 'A005' AND c3.target_column = 'escolaridade' AND c3.code = r.A005
LEFT JOIN codebook c4 ON c4.variable = 'B0011' AND c4.target_column = 'febre' AND c4.code = r.B0011
LEFT JOIN codebook c5 ON c5.variable = 'B0012' AND c5.target_column = 'tosse' AND c5.code = r.B0012
LEFT JOIN codebook c6 ON c6.variable = 'B0014' AND c6.target_column = 'dificuldade_respirar' AND c6.code = r.B0014
LEFT JOIN codebook c7 ON c7.variable = 'B00111' AND c7.target_column = 'perda_olfato_paladar' AND c7.code = r.B00111
LEFT JOIN codebook c8 ON c8.variable = 'B0019' AND c8.target_column = 'fadiga' AND c8.code = r.B0019
LEFT JOIN codebook c9 ON c9.variable = 'B002' AND c9.target_column = 'procurou_atendimento' AND c9.code = r.B002
LEFT JOIN codebook c10 ON c10.variable = 'B0043' AND c10.target_column = 'atendimento_sus_hospital' AND c10.code = r.B0043
LEFT JOIN codebook c11 ON c11.variable = 'B0046' AND c11.target_column = 'atendimento_priv_hospital' AND c11.code = r.B0046
LEFT JOIN codebook c12 ON c12.variable = 'B005' AND c12.target_column = 'internacao' AND c12.code = r.B005
LEFT JOIN codebook c13 ON c13.variable = 'B006' AND c13.target_column = 'sedado_entubado' AND c13.code = r.B006
LEFT JOIN codebook c14 ON c14.variable = 'D0051' AND c14.target_column = 'auxilio_emergencial' AND c14.code = r.D0051
LEFT JOIN codebook c15 ON c15.variable = 'D0061' AND c15.target_column = 'seguro_desemprego' AND c15.code = r.D0061
LEFT JOIN codebook c16 ON c16.variable = 'D0031' AND c16.target_column = 'bolsa_familia' AND c16.code = r.D0031
)
SELECT file_id, line_no, uf_sigla, situacao_domicilio, sexo, escolaridade, febre, tosse, dificuldade_respirar, perda_olfato_paladar, fadiga, procurou_atendimento, atendimento_sus_hospital, atendimento_priv_hospital, internacao, sedado_entubado, auxilio_emergencial, seguro_desemprego, bolsa_familia FROM l
