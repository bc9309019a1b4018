SELECT CASE grouping(chain, npi, ndc) WHEN 2 THEN 'chain_drug' WHEN 3 THEN 'chain' WHEN 5 THEN 'pharmacy'
                                      WHEN 6 THEN 'drug' ELSE 'total' END AS grain,
       chain, npi, ndc, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price,
       sum(revert_rows)::BIGINT AS reverted
FROM claims_with_reverts LEFT JOIN primary_chains USING (npi)
GROUP BY GROUPING SETS ((chain, ndc), (chain), (npi), (ndc), ())
HAVING count(*) > 0
