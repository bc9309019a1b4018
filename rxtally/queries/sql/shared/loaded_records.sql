SELECT * FROM file_records WHERE root = 'input' AND len(bad_columns) = 0
