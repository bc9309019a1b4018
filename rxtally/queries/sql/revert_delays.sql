SELECT chain, date_trunc('month', ts)::DATE AS month_start, count(*) AS fills, count(delay) AS reverted,
       count(*) FILTER (delay <= 24) AS within_1_day, count(*) FILTER (delay <= 336) AS within_14_days,
       median(delay) AS median_hours
FROM (
    SELECT *, CASE WHEN revert_rows > 0 THEN greatest(epoch_us(first_revert_ts) - epoch_us(ts), 0) / 3600e6 END AS delay
    FROM first_claims JOIN primary_chains USING (npi)
)
GROUP BY 1, 2
