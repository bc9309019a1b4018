SELECT id, npi, ndc, price, quantity, ts,
       CASE WHEN NOT is_new THEN 'kept'
            WHEN bool_and(is_new) OVER (PARTITION BY id) THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM (
    SELECT id, npi, ndc, price, quantity, ts, false AS is_new FROM valid_claims
    UNION ALL
    SELECT id, npi, ndc, price, quantity, ts, true FROM loaded_claims
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, npi, ndc, price, quantity, is_new) = 1
