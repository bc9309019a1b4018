WITH cheapest AS (
    SELECT ndc, chain, avg(unit_price) AS best_price
    FROM chain_claims WHERE price > 0 AND quantity > 0
    GROUP BY ndc, chain
    QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY round(avg(unit_price) * 1e8), chain) = 1
)
SELECT ndc, chain, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(fsum(greatest(price - quantity * best_price, 0)) * 1e8) / 1e6, 0) / 100 AS savings
FROM priced_claims JOIN cheapest USING (ndc)
GROUP BY ndc, chain
