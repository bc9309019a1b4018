WITH sightings AS (
    SELECT dataset, file_path, required, unnest(list_distinct(json_keys(record))) AS field_name, 1 AS records
    FROM file_records WHERE root = 'input'
    UNION ALL
    SELECT dataset, file_path, required, unnest(list_distinct(delivered)), len(records)
    FROM parsed_files WHERE root = 'input' AND dataset = 'pharmacies' AND records IS NOT NULL
)
SELECT dataset, field_name, count(DISTINCT file_path) AS files, sum(records)::BIGINT AS records,
       [name FOR name IN required IF replace(name, '_', '') = regexp_replace(lower(field_name), '[\s_-]', '', 'g')][1]
           AS resembles
FROM sightings
WHERE NOT list_contains(required, field_name)
GROUP BY dataset, field_name, required
