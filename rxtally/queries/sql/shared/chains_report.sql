SELECT ndc,
       list({'name': chain, 'avg_price': round_even(round(mean * 1e8) / 1e6, 0) / 100}
            ORDER BY round(mean * 1e8) NULLS LAST, chain)[:2] AS chain
FROM (
    SELECT ndc, chain, avg(price / nullif(quantity, 0)) AS mean
    FROM loaded_claims JOIN loaded_pharmacies USING (npi)
    GROUP BY ndc, chain
)
GROUP BY ndc
