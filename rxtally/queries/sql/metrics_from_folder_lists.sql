WITH pooled AS (SELECT * FROM file_records WHERE len(bad_columns) = 0)
SELECT npi, ndc, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(avg(price / nullif(quantity, 0)) * 1e8) / 1e6, 0) / 100 AS avg_price,
       sum((SELECT count(*) FROM pooled r WHERE r.dataset = 'reverts' AND r.claim_id = c.id))::BIGINT AS reverted
FROM pooled c
WHERE dataset = 'claims' AND npi IN (SELECT npi FROM pooled WHERE dataset = 'pharmacies')
GROUP BY npi, ndc
