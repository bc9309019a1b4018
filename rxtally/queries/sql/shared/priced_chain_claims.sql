SELECT * FROM priced_claims JOIN primary_chains USING (npi)
