SELECT id, npi, ndc, price, quantity, ts, count(*) OVER (PARTITION BY id) AS copies
FROM valid_claims
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, npi, ndc, price, quantity) = 1
