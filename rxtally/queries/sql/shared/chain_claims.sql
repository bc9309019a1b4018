SELECT *, price / nullif(quantity, 0) AS unit_price FROM valid_claims JOIN valid_pharmacies USING (npi)
