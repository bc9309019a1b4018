-- Each file's records as JSON values, null if it is unreadable, and the field names that occur in it.
SELECT root, dataset, file_path,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[') THEN json_extract(body, '$[*]') END AS records,
       flatten([json_keys(record) FOR record IN records]) AS delivered,
       CASE dataset WHEN 'claims' THEN ['id', 'npi', 'ndc', 'price', 'quantity', 'timestamp']
                    ELSE ['id', 'claim_id', 'timestamp'] END AS required
FROM input_files WHERE dataset <> 'pharmacies'
UNION ALL
SELECT root, dataset, file_path,
       CASE WHEN list_max([len(line) FOR line IN lines]) = len(lines[1]) THEN [
           json_object('chain', nullif(line[list_position(lines[1], 'chain')], ''),
                       'npi', nullif(line[list_position(lines[1], 'npi')], ''))
           FOR line IN lines[2:]
       ] END,
       lines[1],
       ['chain', 'npi']
FROM csv_tables
