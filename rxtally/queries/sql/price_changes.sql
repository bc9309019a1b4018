SELECT *, lag(unit_price) OVER history AS previous_price, lag(ts) OVER history AS previous_ts
FROM (
    SELECT id, npi, ndc, ts, round_even(round(unit_price * 1e8) / 1e6, 0) / 100 AS unit_price
    FROM first_claims WHERE price > 0 AND quantity > 0
)
WINDOW history AS (PARTITION BY npi, ndc ORDER BY ts, id)
QUALIFY unit_price <> previous_price
