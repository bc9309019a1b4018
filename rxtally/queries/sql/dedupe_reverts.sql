SELECT id, claim_id, ts, count(*) OVER (PARTITION BY id) AS copies
FROM valid_reverts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, claim_id) = 1
