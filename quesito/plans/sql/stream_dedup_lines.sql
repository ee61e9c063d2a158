SELECT DISTINCT file_id, line_no, source_file, arrived_at, UF, V1022, A003, A005, A002, B0011, B0012, B0014, B00111, B0019, B002, B0043, B0046, B005, B006, D0051, D0061, D0031 FROM raw_answers
