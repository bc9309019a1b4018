SELECT npi, ndc, count(*) FILTER (revert_rows = 0) AS fills,
       round_even(round(coalesce(fsum(price) FILTER (revert_rows = 0), 0) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(avg(unit_price) FILTER (revert_rows = 0) * 1e8) / 1e6, 0) / 100 AS avg_price,
       count(*) FILTER (revert_rows > 0) AS reverted
FROM first_claims JOIN primary_chains USING (npi)
GROUP BY npi, ndc
