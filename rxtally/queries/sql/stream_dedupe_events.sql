SELECT 'claims' AS dataset, id, NULL::VARCHAR AS claim_id, npi, ndc, price, quantity, ts FROM valid_claims
UNION BY NAME
SELECT 'reverts' AS dataset, id, claim_id, ts FROM valid_reverts
