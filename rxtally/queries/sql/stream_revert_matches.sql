SELECT c.id AS claim_id, r.id AS revert_id, npi, ndc, price, c.ts AS claim_ts, r.ts AS revert_ts
FROM valid_claims c JOIN valid_reverts r ON r.claim_id = c.id AND r.ts BETWEEN c.ts AND c.ts + INTERVAL 14 DAYS
WHERE c.received_at BETWEEN c.ts AND c.ts + INTERVAL 7 DAYS AND r.received_at BETWEEN r.ts AND r.ts + INTERVAL 7 DAYS
