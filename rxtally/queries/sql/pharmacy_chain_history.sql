WITH entries AS (
    SELECT npi, chain, NULL::TIMESTAMP AS valid_from FROM primary_chains
    UNION ALL
    SELECT npi, first(chain ORDER BY received_at DESC, chain), ts FROM valid_updates GROUP BY npi, ts
), moves AS (
    SELECT * FROM entries
    QUALIFY chain IS DISTINCT FROM lag(chain) OVER (PARTITION BY npi ORDER BY valid_from NULLS FIRST)
)
SELECT npi, row_number() OVER history::INT AS period_no, chain, valid_from, lead(valid_from) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY npi ORDER BY valid_from NULLS FIRST)
