SELECT npi, ndc, count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 AS avg_price,
       sum(revert_rows)::BIGINT AS reverted
FROM claims_with_reverts
GROUP BY npi, ndc
