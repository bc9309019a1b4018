WITH judged AS (
    SELECT npi, price, date_trunc('month', ts)::DATE AS month_start, revert_rows = 0 AS stands,
           received_at < month_start + INTERVAL 1 MONTH AND NOT EXISTS (
               SELECT 1 FROM valid_reverts r
               WHERE r.claim_id = c.id AND r.received_at < date_trunc('month', c.ts) + INTERVAL 1 MONTH
           ) AS stood
    FROM claims_with_reverts c
)
SELECT npi, month_start, count(*) FILTER (stood) AS closing_fills,
       round_even(round(coalesce(fsum(price) FILTER (stood), 0) * 1e8) / 1e6, 0) / 100 AS closing_total,
       count(*) FILTER (stands) AS final_fills,
       round_even(round(coalesce(fsum(price) FILTER (stands), 0) * 1e8) / 1e6, 0) / 100 AS final_total
FROM judged
GROUP BY npi, month_start
