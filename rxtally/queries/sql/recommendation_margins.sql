WITH ranked AS (
    SELECT ndc, chain, avg(unit_price) AS mean,
           row_number() OVER (PARTITION BY ndc ORDER BY round(avg(unit_price) * 1e8), chain) AS place
    FROM chain_claims WHERE price > 0 AND quantity > 0
    GROUP BY ndc, chain
), measured AS (
    SELECT ndc, chain, mean, place, var_samp(unit_price) * sum(weight ** 2) / sum(weight) ** 2 AS variance_of_mean
    FROM priced_claims
    JOIN (SELECT npi, chain, count(*) AS weight FROM valid_pharmacies GROUP BY ALL) USING (npi)
    JOIN ranked USING (ndc, chain)
    GROUP BY ndc, chain, mean, place
)
SELECT ndc, a.chain, b.chain AS runner_up, b.mean - a.mean AS lead,
       sqrt(a.variance_of_mean + b.variance_of_mean) AS standard_error
FROM measured a JOIN measured b USING (ndc)
WHERE a.place = 1 AND b.place = 2
