SELECT id, npi, ndc, price, quantity, ts, chain, unit_price, revert_rows AS reverted, first_revert_ts
FROM claims_with_reverts LEFT JOIN valid_pharmacies USING (npi)
