SELECT chain, ts::DATE AS fill_date, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price
FROM valid_claims JOIN primary_chains USING (npi)
WHERE received_at BETWEEN ts AND ts + INTERVAL 7 DAYS
GROUP BY 1, 2
