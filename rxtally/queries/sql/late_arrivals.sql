SELECT dataset, lag_days, count(*) AS events,
       sum(count(*)) OVER (PARTITION BY dataset ORDER BY lag_days)
           / sum(count(*)) OVER (PARTITION BY dataset) AS cumulative_share
FROM (
    SELECT dataset, floor((epoch_us(received_at) - epoch_us(ts)) / 86400e6)::BIGINT AS lag_days
    FROM (
        SELECT 'claims' AS dataset, ts, received_at FROM valid_claims
        UNION ALL
        SELECT 'reverts', ts, received_at FROM valid_reverts
    )
)
GROUP BY dataset, lag_days
