WITH actual AS (
    SELECT ndc, date_trunc('month', ts)::DATE AS month_start, chain, count(*) AS fills,
           round(avg(unit_price) * 1e8) AS price
    FROM chain_claims WHERE quantity <> 0 GROUP BY ALL
), shown AS (
    SELECT m.ndc, m.month_start, m.best, c.chain, round(avg(c.unit_price) * 1e8) AS price
    FROM (SELECT ndc, month_start, min(price) AS best FROM actual GROUP BY ALL) m
    JOIN chain_claims c ON c.ndc = m.ndc AND c.received_at < m.month_start AND c.quantity <> 0
    GROUP BY ALL
)
SELECT s.ndc, s.month_start,
       row_number() OVER (PARTITION BY s.ndc, s.month_start ORDER BY s.price, s.chain)::INTEGER AS price_rank, s.chain,
       round_even(s.price / 1e6, 0) / 100 AS shown_price, coalesce(a.fills, 0) AS fills,
       round_even(a.price / 1e6, 0) / 100 AS actual_price, round_even(s.best / 1e6, 0) / 100 AS best_price,
       CASE WHEN a.fills > 0 THEN (
           SELECT count(*) FROM actual o WHERE o.ndc = s.ndc AND o.month_start = s.month_start AND o.price < a.price
       ) END AS cheaper_chains
FROM shown s LEFT JOIN actual a USING (ndc, month_start, chain)
QUALIFY price_rank <= 2
