SELECT * FROM claims_with_reverts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, npi, ndc, price, quantity) = 1
