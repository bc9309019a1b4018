SELECT file_path, row_index, chain, npi FROM loaded_records WHERE dataset = 'pharmacies'
