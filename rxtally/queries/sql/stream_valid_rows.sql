SELECT 'claims' AS dataset, file_path, row_index, id, NULL::VARCHAR AS claim_id, npi, ndc, price, quantity, ts
FROM loaded_claims
UNION ALL BY NAME
SELECT 'reverts' AS dataset, * FROM loaded_reverts
