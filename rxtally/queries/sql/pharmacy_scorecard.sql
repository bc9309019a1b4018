SELECT npi, count(*) AS fills, avg((revert_rows > 0)::INT) AS revert_rate,
       fsum(price) / sum(quantity * market_price) AS price_index
FROM (
    SELECT *, avg(unit_price) OVER (PARTITION BY ndc) AS market_price
    FROM first_claims WHERE price > 0 AND quantity > 0
)
GROUP BY npi
