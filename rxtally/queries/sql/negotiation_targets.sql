SELECT *, row_number() OVER places AS spend_rank,
       sum(total_price) OVER places / nullif(sum(total_price) OVER (), 0) AS cumulative_share
FROM (
    SELECT ndc, quantity, count(*) AS fills, count(DISTINCT npi) AS pharmacies,
           round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price
    FROM first_claims WHERE price > 0 AND quantity > 0 AND revert_rows = 0
    GROUP BY ndc, quantity
)
WINDOW places AS (ORDER BY total_price DESC, ndc, quantity)
