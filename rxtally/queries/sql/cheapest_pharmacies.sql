SELECT ndc, row_number() OVER (PARTITION BY ndc ORDER BY round(avg(price / quantity) * 1e8), npi)::INT AS price_rank,
       npi, count(*) AS fills,
       round_even(round(avg(price / quantity) * 1e8) / 1e6, 0) / 100 AS avg_price
FROM valid_claims JOIN primary_chains USING (npi)
WHERE quantity <> 0
GROUP BY ndc, npi
QUALIFY price_rank <= 5
