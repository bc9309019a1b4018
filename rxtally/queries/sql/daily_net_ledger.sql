WITH entries AS (
    SELECT npi, ts::DATE AS entry_date, price AS debit, 0 AS credit FROM first_claims
    UNION ALL
    SELECT npi, greatest(ts, first_revert_ts)::DATE, 0, price FROM first_claims WHERE revert_rows > 0
)
SELECT npi, entry_date,
       round_even(round(fsum(debit) * 1e8) / 1e6, 0) / 100 AS billed,
       round_even(round(fsum(credit) * 1e8) / 1e6, 0) / 100 AS reversed,
       round_even(round(fsum(fsum(debit - credit)) OVER so_far * 1e8) / 1e6, 0) / 100 AS balance
FROM entries
GROUP BY npi, entry_date
WINDOW so_far AS (PARTITION BY npi ORDER BY entry_date)
