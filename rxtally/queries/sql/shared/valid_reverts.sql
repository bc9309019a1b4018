SELECT * FROM reverts WHERE id IS NOT NULL AND claim_id IS NOT NULL AND ts IS NOT NULL
