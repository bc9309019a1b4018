SELECT file_path, row_index, id, claim_id, ts FROM loaded_records WHERE dataset = 'reverts'
