SELECT DISTINCT ON (ndc, chain, fill_date) ndc, chain, ts::DATE AS fill_date, count(*) OVER last_30_days AS fills,
       round_even(round(avg(unit_price) OVER last_30_days * 1e8) / 1e6, 0) / 100 AS avg_price
FROM chain_claims
WINDOW last_30_days AS (PARTITION BY ndc, chain ORDER BY ts::DATE RANGE INTERVAL 29 DAYS PRECEDING)
