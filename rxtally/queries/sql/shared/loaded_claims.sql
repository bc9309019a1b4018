SELECT file_path, row_index, id, npi, ndc, price, quantity, ts FROM loaded_records WHERE dataset = 'claims'
