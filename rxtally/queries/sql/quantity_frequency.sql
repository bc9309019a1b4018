SELECT ndc, quantity, fills, row_number() OVER places::INT AS frequency_rank,
       fills / sum(fills) OVER drug AS share, sum(fills) OVER places / sum(fills) OVER drug AS cumulative_share
FROM (SELECT ndc, quantity, count(*) AS fills FROM valid_claims GROUP BY ndc, quantity)
WINDOW drug AS (PARTITION BY ndc), places AS (PARTITION BY ndc ORDER BY fills DESC, quantity)
