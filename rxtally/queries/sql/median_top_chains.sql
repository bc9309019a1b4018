SELECT ndc, row_number() OVER (PARTITION BY ndc ORDER BY round(median(unit_price) * 1e8), chain)::INT AS price_rank,
       chain, count(*) AS fills,
       round_even(round(median(unit_price) * 1e8) / 1e6, 0) / 100 AS median_price
FROM chain_claims
WHERE price > 0 AND quantity > 0
GROUP BY ndc, chain
QUALIFY price_rank <= 2
