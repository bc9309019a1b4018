WITH prices AS (
    SELECT chain, ndc, date_trunc('month', ts)::DATE AS month_start, median(unit_price) AS price, count(*) AS fills
    FROM priced_chain_claims GROUP BY ALL
), factors AS (
    SELECT m.chain, m.month_start, count(p.ndc) AS matched_drugs,
           exp(sum((m.fills + p.fills) * (ln(m.price) - ln(p.price))) / sum(m.fills + p.fills)) AS monthly_factor
    FROM prices m
    LEFT JOIN prices p ON (p.chain, p.ndc) = (m.chain, m.ndc) AND p.month_start + INTERVAL 1 MONTH = m.month_start
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(monthly_factor, 1)) OVER (PARTITION BY chain ORDER BY month_start) AS price_index
FROM factors
