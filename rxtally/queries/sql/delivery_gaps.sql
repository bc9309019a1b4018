WITH gaps AS (
    SELECT npi, received_at AS gap_start, lead(received_at) OVER (PARTITION BY npi ORDER BY received_at) AS gap_end,
           max(received_at) OVER () AS latest
    FROM (SELECT DISTINCT npi, received_at FROM valid_claims)
), measured AS (
    SELECT *, epoch_us(coalesce(gap_end, latest)) - epoch_us(gap_start) AS micros,
           median(epoch_us(gap_end) - epoch_us(gap_start)) OVER pharmacy AS usual, count(*) OVER pharmacy AS deliveries
    FROM gaps WINDOW pharmacy AS (PARTITION BY npi)
)
SELECT npi, gap_start, gap_end, micros / 3600e6 AS gap_hours, usual / 3600e6 AS usual_hours
FROM measured WHERE deliveries >= 10 AND micros > greatest(24 * 3600e6, 10 * usual)
