SELECT id, npi, ndc, price, quantity, ts FROM valid_claims WHERE id NOT IN (SELECT claim_id FROM valid_reverts)
