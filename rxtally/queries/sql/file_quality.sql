SELECT f.dataset, file_path, count(row_index) AS total_rows,
       count(*) FILTER (len(bad_columns) = 0) AS valid_rows,
       count(*) FILTER (len(bad_columns) > 0) AS invalid_rows
FROM parsed_files f LEFT JOIN file_records USING (file_path)
WHERE f.root = 'input' AND records IS NOT NULL
GROUP BY f.dataset, file_path
