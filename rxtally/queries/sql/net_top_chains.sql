SELECT ndc,
       row_number() OVER (PARTITION BY ndc ORDER BY round(avg(unit_price) * 1e8) NULLS LAST, chain)::INT AS price_rank,
       chain, count(*) AS fills,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price
FROM first_claims JOIN (SELECT DISTINCT npi, chain FROM valid_pharmacies) USING (npi)
WHERE revert_rows = 0
GROUP BY ndc, chain
QUALIFY price_rank <= 2
