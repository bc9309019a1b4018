SELECT dataset, file_path, received_at,
       first(file_path) OVER (PARTITION BY dataset, f.body ORDER BY received_at, file_path) AS copy_of
FROM input_files f
JOIN (FROM claim_files UNION ALL FROM revert_files UNION ALL FROM pharmacy_files) USING (file_path)
WHERE root = 'input' AND f.body <> ''
QUALIFY copy_of <> file_path
