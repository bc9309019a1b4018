SELECT * FROM loaded_claims
