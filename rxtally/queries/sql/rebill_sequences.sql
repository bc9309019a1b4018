WITH RECURSIVE successors AS (
    SELECT c.id, first(s.id ORDER BY s.ts, s.id) AS successor
    FROM first_claims c JOIN first_claims s USING (npi, ndc, quantity)
    WHERE c.revert_rows > 0
      AND s.ts > greatest(c.ts, c.first_revert_ts) AND s.ts <= greatest(c.ts, c.first_revert_ts) + INTERVAL 24 HOURS
    GROUP BY c.id
), walks AS (
    SELECT id, id AS reached, 0 AS hops FROM first_claims WHERE revert_rows > 0
    UNION ALL
    SELECT w.id, s.successor, w.hops + 1 FROM walks w JOIN successors s ON s.id = w.reached
)
SELECT w.id, w.reached AS final_id, w.hops, c.price AS final_price, c.revert_rows > 0 AS final_reverted
FROM walks w JOIN first_claims c ON c.id = w.reached
WHERE w.reached NOT IN (SELECT id FROM successors)
