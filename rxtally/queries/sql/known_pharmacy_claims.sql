SELECT id, npi, ndc, price, quantity, ts FROM valid_claims WHERE npi IN (SELECT npi FROM valid_pharmacies)
