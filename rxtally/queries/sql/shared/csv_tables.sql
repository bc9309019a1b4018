-- The fields of each line of a CSV file, header first; null if a quote is left open.
SELECT root, dataset, file_path,
       CASE WHEN regexp_full_match(text, line || '(?:\r?\n' || line || ')*') THEN [
           [
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
               FOR raw IN regexp_extract_all(',' || record, ',(' || field || ')', 1)
           ]
           FOR record IN regexp_extract_all(text, line) IF record <> ''
       ] END AS lines
FROM (
    SELECT *,
           regexp_replace(body, '^\x{FEFF}', '') AS text,
           '(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)' AS field,
           field || '(?:,' || field || ')*' AS line
    FROM input_files WHERE dataset = 'pharmacies'
)
