WITH monthly AS (
    SELECT ndc, date_trunc('month', ts)::DATE AS month_start, count(*) AS fills,
           round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
           round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price,
           sum(revert_rows)::BIGINT AS reverted
    FROM claims_with_reverts
    GROUP BY 1, 2
)
SELECT m.ndc, m.month_start, m.fills, m.total_price, m.avg_price,
       round(m.avg_price - p.avg_price, 2) AS price_change, m.reverted
FROM monthly m LEFT JOIN monthly p ON p.ndc = m.ndc AND p.month_start + INTERVAL 1 MONTH = m.month_start
