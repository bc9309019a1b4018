SELECT ndc, count(*) AS fills, min(unit_price) AS min_price, quantile_cont(unit_price, 0.25) AS p25_price,
       median(unit_price) AS median_price, quantile_cont(unit_price, 0.75) AS p75_price, max(unit_price) AS max_price
FROM priced_claims
GROUP BY ndc
