WITH texts AS (
    SELECT 'claims' AS dataset, unnest(['id', 'npi', 'ndc']) AS column_name, unnest([id, npi, ndc]) AS value FROM claims
    UNION ALL
    SELECT 'reverts', unnest(['id', 'claim_id']), unnest([id, claim_id]) FROM reverts
    UNION ALL
    SELECT 'pharmacies', unnest(['chain', 'npi']), unnest([chain, npi]) FROM pharmacies
), cells AS (
    SELECT *, value = '' OR value LIKE ' %' OR value LIKE '% ' AS is_doubtful FROM texts
    UNION ALL
    SELECT 'claims', name, CASE WHEN isfinite(number) THEN (number + 0.0)::VARCHAR END, number <= 0
    FROM (SELECT unnest(['price', 'quantity']) AS name, unnest([price, quantity]) AS number FROM claims)
    UNION ALL
    SELECT 'claims', 'ts', ts::VARCHAR, ts > received_at FROM claims
    UNION ALL
    SELECT 'reverts', 'ts', ts::VARCHAR, ts > received_at FROM reverts
), required AS (
    SELECT 'claims' AS dataset, unnest(['id', 'npi', 'ndc', 'price', 'quantity', 'ts']) AS column_name
    UNION ALL
    SELECT 'reverts', unnest(['id', 'claim_id', 'ts'])
    UNION ALL
    SELECT 'pharmacies', unnest(['chain', 'npi'])
)
SELECT dataset, column_name, count(cells.dataset) AS total_rows, count(cells.dataset) - count(value) AS missing,
       count(DISTINCT value) AS distinct_values, count(value) FILTER (is_doubtful) AS doubtful
FROM required LEFT JOIN cells USING (dataset, column_name)
GROUP BY dataset, column_name
