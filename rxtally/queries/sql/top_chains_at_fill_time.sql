WITH credited AS (
    SELECT ndc, price / nullif(quantity, 0) AS unit_price,
           coalesce(
               (SELECT first(u.chain ORDER BY u.ts DESC, u.received_at DESC, u.chain)
                FROM valid_updates u WHERE u.npi = c.npi AND u.ts <= c.ts),
               (SELECT p.chain FROM primary_chains p WHERE p.npi = c.npi)
           ) AS chain
    FROM valid_claims c
)
SELECT ndc,
       row_number() OVER (PARTITION BY ndc ORDER BY round(avg(unit_price) * 1e8) NULLS LAST, chain)::INT AS price_rank,
       chain, count(*) AS fills,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price
FROM credited
WHERE chain IS NOT NULL
GROUP BY ndc, chain
QUALIFY price_rank <= 2
