SELECT dataset, file_path,
       unnest([name FOR name IN required IF NOT list_contains(delivered, name)]) AS column_name,
       len(records) AS lost_rows
FROM parsed_files
WHERE root = 'input' AND records IS NOT NULL
