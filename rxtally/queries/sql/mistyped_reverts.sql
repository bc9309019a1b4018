SELECT r.id, r.claim_id, r.ts, min(c.id) AS likely_claim_id, count(DISTINCT c.id) AS candidates
FROM valid_reverts r JOIN valid_claims c ON lower(trim(c.id, ' ')) = lower(trim(r.claim_id, ' '))
WHERE r.claim_id NOT IN (SELECT id FROM valid_claims)
GROUP BY r.id, r.claim_id, r.ts
