SELECT ndc, count(*) AS fills, count(DISTINCT quantity) AS quantities,
       pow(2, regr_slope(ln(unit_price), ln(quantity))) AS doubling_factor
FROM priced_claims
GROUP BY ndc
HAVING quantities > 1
