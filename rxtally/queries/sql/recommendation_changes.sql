WITH means AS (
    SELECT ndc, chain, bool_or(received_at < '2025-10-01') AS was_known,
           round(avg(unit_price) FILTER (received_at < '2025-10-01') * 1e8) AS old_mean,
           round(avg(unit_price) * 1e8) AS new_mean
    FROM chain_claims
    GROUP BY ndc, chain
)
SELECT ndc, coalesce(list(chain ORDER BY old_mean NULLS LAST, chain) FILTER (was_known), [])[:2] AS old_chains,
       list(chain ORDER BY new_mean NULLS LAST, chain)[:2] AS new_chains
FROM means
GROUP BY ndc
HAVING old_chains <> new_chains
