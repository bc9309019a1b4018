SELECT *,
       price / nullif(quantity, 0) AS unit_price,
       (SELECT count(*) FROM valid_reverts r WHERE r.claim_id = c.id) AS revert_rows,
       (SELECT min(r.ts) FROM valid_reverts r WHERE r.claim_id = c.id) AS first_revert_ts
FROM valid_claims c
