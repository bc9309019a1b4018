SELECT npi, coalesce(entries, 0) AS list_rows, coalesce(names, []) AS chains, coalesce(billings, 0) AS fills,
       round_even(round(coalesce(billed, 0) * 1e8) / 1e6, 0) / 100 AS total_price,
       CASE WHEN entries IS NULL THEN 'unlisted' WHEN len(names) > 1 THEN 'conflicting'
            WHEN entries > 1 THEN 'repeated' WHEN billings IS NULL THEN 'idle' ELSE 'ok' END AS status
FROM (SELECT npi, count(*) AS entries, list_sort(list(DISTINCT chain)) AS names FROM valid_pharmacies GROUP BY npi)
FULL JOIN (SELECT npi, count(*) AS billings, fsum(price) AS billed FROM valid_claims GROUP BY npi) USING (npi)
