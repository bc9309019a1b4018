SELECT ndc, list(quantity ORDER BY fills DESC, quantity) AS most_prescribed_quantity
FROM (
    SELECT ndc, quantity, count(*) AS fills
    FROM first_claims JOIN primary_chains USING (npi)
    WHERE revert_rows = 0
    GROUP BY ndc, quantity
)
GROUP BY ndc
