SELECT id, npi, ndc, ts, unit_price, usual_price
FROM priced_claims
JOIN (
    SELECT ndc, median(unit_price) AS usual_price FROM priced_claims WHERE received_at < '2025-07-01' GROUP BY ndc
) USING (ndc)
WHERE received_at >= '2025-07-01' AND round(unit_price / usual_price, 8) > 2
