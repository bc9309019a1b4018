SELECT id, npi, ndc, ts, price / quantity AS unit_price, median_price, price / quantity / median_price AS price_ratio
FROM valid_claims JOIN (SELECT ndc, median(unit_price) AS median_price FROM priced_claims GROUP BY ndc) USING (ndc)
WHERE quantity <> 0 AND round(price_ratio, 8) NOT BETWEEN 0.2 AND 5
