WITH usual_sizes AS (
    SELECT ndc, quantity FROM valid_claims WHERE quantity > 0 GROUP BY ndc, quantity
    QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY count(*) DESC, quantity) = 1
)
SELECT ndc, row_number() OVER (PARTITION BY ndc ORDER BY round(avg(price) * 1e8), chain)::INT AS price_rank,
       quantity, chain, count(*) AS fills,
       round_even(round(avg(price) * 1e8) / 1e6, 0) / 100 AS avg_total_price
FROM chain_claims JOIN usual_sizes USING (ndc, quantity)
GROUP BY ndc, quantity, chain
QUALIFY price_rank <= 2
