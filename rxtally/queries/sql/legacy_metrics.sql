SELECT regexp_replace(npi, '^0*(\d+)$', '\1') AS npi, regexp_replace(ndc, '^0*(\d+)$', '\1') AS ndc,
       count(*) AS fills,
       round_even(round(fsum(price) * 1e8) / 1e6, 0) / 100 AS total_price,
       CASE WHEN NOT bool_or(quantity = 0 AND price <> 0)
            THEN round_even(round(avg(unit_price) * 1e8) / 1e6, 0) / 100 END AS avg_price,
       sum(revert_rows)::BIGINT AS reverted
FROM claims_with_reverts
GROUP BY 1, 2
