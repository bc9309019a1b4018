SELECT 'claims' AS dataset, id, count(*) AS copies, count(DISTINCT (npi, ndc, price, quantity, ts)) AS versions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM valid_claims GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'reverts', id, count(*), count(DISTINCT (claim_id, ts)), min(ts), max(ts)
FROM valid_reverts GROUP BY id HAVING count(*) > 1
