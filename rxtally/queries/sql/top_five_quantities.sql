SELECT ndc, list(quantity ORDER BY fills DESC, quantity)[:5] AS most_prescribed_quantity
FROM (SELECT ndc, quantity, count(*) AS fills FROM valid_claims GROUP BY ndc, quantity)
GROUP BY ndc
