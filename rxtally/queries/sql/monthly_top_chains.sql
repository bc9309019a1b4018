SELECT ndc, month_start,
       row_number() OVER (
           PARTITION BY ndc, month_start ORDER BY round(avg(unit_price) * 1e8) NULLS LAST, chain
       )::INT AS price_rank,
       chain, count(*) AS fills,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM chain_claims)
GROUP BY ndc, month_start, chain
QUALIFY price_rank <= 2
