WITH monthly AS (
    SELECT ndc, date_trunc('month', ts)::DATE AS month_start, sum(quantity) AS units,
           round_even(round(fsum(price) * 1e8) / 1e6, 0) AS cents
    FROM first_claims WHERE price > 0 AND quantity > 0 AND revert_rows = 0
    GROUP BY 1, 2
), shifted AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly
), compared AS (
    SELECT ndc, month_start, coalesce(m.cents, 0) AS spent, spent - coalesce(p.cents, 0) AS moved,
           coalesce(round_even(round((m.units - p.units) * p.cents / p.units * 1e6) / 1e6, 0), moved) AS by_volume
    FROM monthly m FULL JOIN shifted p USING (ndc, month_start)
)
SELECT ndc, month_start, spent / 100 AS total_price, moved / 100 AS change, by_volume / 100 AS volume_effect,
       (moved - by_volume) / 100 AS price_effect
FROM compared
WHERE month_start IN (SELECT month_start FROM monthly INTERSECT SELECT month_start FROM shifted)
