SELECT dataset, count(file_path) AS valid_rows, count(file_path) > 0 AS has_data,
       bool_and(count(file_path) > 0) OVER () AS passed
FROM (VALUES ('pharmacies'), ('claims'), ('reverts')) AS datasets(dataset)
LEFT JOIN loaded_records USING (dataset)
GROUP BY dataset
