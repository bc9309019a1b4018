SELECT split_part(file_path, '/', 1) AS root, split_part(file_path, '/', 2) AS dataset, file_path, body
FROM (
    SELECT * FROM claim_files WHERE regexp_full_match(file_path, '(input|backfill)/claims/[^./][^/]*\.json')
    UNION ALL
    SELECT * FROM revert_files WHERE regexp_full_match(file_path, '(input|backfill)/reverts/[^./][^/]*\.json')
    UNION ALL
    SELECT * FROM pharmacy_files WHERE regexp_full_match(file_path, '(input|backfill)/pharmacies/[^./][^/]*\.csv')
)
