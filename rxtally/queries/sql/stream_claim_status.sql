SELECT id, npi, ndc, price, quantity, ts, reverted_at,
       CASE WHEN ts IS NULL THEN 'awaiting_claim' WHEN reverted_at IS NULL THEN 'active' ELSE 'reverted' END AS status
FROM first_claims
FULL JOIN (SELECT claim_id AS id, min(ts) AS reverted_at FROM valid_reverts GROUP BY claim_id) USING (id)
