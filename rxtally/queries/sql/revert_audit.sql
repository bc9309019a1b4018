SELECT r.id, r.claim_id, r.ts, count(c.id) AS claim_rows, min(c.ts) AS claim_ts,
       CASE WHEN r.claim_id NOT IN (SELECT id FROM claims WHERE id IS NOT NULL) THEN 'no_claim'
            WHEN count(c.id) = 0 THEN 'invalid_claim'
            WHEN r.ts < min(c.ts) THEN 'before_claim'
            ELSE 'matched' END AS status
FROM (SELECT DISTINCT id, claim_id, ts FROM valid_reverts) r
LEFT JOIN valid_claims c ON c.id = r.claim_id
GROUP BY r.id, r.claim_id, r.ts
