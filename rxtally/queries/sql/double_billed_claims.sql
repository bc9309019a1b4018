SELECT id, npi, ndc, price, quantity, ts, lag(id) OVER alike AS previous_id, lag(ts) OVER alike AS previous_ts
FROM first_claims
WHERE revert_rows = 0
WINDOW alike AS (PARTITION BY npi, ndc, price, quantity ORDER BY ts, id)
QUALIFY ts <= previous_ts + INTERVAL 10 MINUTES
