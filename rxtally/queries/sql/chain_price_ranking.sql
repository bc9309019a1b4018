SELECT ndc, chain, count(*) AS fills,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price,
       row_number() OVER (PARTITION BY ndc ORDER BY round(avg(unit_price) * 1e8) NULLS LAST, chain)::INT AS price_rank
FROM chain_claims
GROUP BY ndc, chain
