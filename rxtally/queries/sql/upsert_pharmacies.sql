WITH latest AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY npi ORDER BY ts DESC, received_at DESC, chain) = 1
)
SELECT npi, coalesce(u.chain, p.chain) AS chain, p.chain AS previous_chain,
       CASE WHEN p.chain IS NULL THEN 'added' WHEN u.chain <> p.chain THEN 'changed' ELSE 'kept' END AS outcome
FROM primary_chains p FULL JOIN latest u USING (npi)
