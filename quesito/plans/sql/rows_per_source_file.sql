SELECT file_id, source_file, TRY_CAST(regexp_extract(source_file, 'ano=([0-9]{4})', 1) AS INTEGER) AS ano, TRY_CAST(regexp_extract(source_file, 'mes=([0-9]{1,2})', 1) AS INTEGER) AS mes, rows, distinct_lines,
  rows - distinct_lines AS repeated_rows, first_arrival
FROM (SELECT file_id, min(source_file) AS source_file, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines, min(arrived_at) AS first_arrival
      FROM raw_answers GROUP BY file_id)
