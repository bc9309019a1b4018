SELECT npi, ndc, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(avg(price / nullif(quantity, 0)) * 1e8) / 1e6, 0) / 100 AS avg_price,
       sum((SELECT count(*) FROM loaded_reverts r WHERE r.claim_id = c.id))::BIGINT AS reverted
FROM loaded_claims c
GROUP BY npi, ndc
