SELECT *,
       [
           name FOR name IN required IF CASE name
               WHEN 'price' THEN NOT coalesce(isfinite(price), false)
               WHEN 'quantity' THEN NOT coalesce(isfinite(quantity), false)
               WHEN 'timestamp' THEN ts IS NULL
               ELSE json_extract_string(record, name) IS NULL END
       ] AS bad_columns
FROM (
    SELECT root, dataset, file_path, row_index, record, required,
           record ->> 'id' AS id, record ->> 'claim_id' AS claim_id, record ->> 'chain' AS chain,
           record ->> 'npi' AS npi, record ->> 'ndc' AS ndc,
           '^ *([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?) *$' AS decimal_number,
           try_cast(regexp_extract(record ->> 'price', decimal_number, 1) AS DOUBLE) AS price,
           try_cast(regexp_extract(record ->> 'quantity', decimal_number, 1) AS DOUBLE) AS quantity,
           try_cast(regexp_extract(
               record ->> 'timestamp',
               '^(\d{4}-\d\d-\d\d(?:$|[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?))(?:Z|[+-]\d\d(?::?\d\d)?)?$', 1
           ) AS TIMESTAMP) AS ts
    FROM (
        SELECT root, dataset, file_path, required, unnest(records) AS record, unnest(range(len(records))) AS row_index
        FROM parsed_files
    )
)
