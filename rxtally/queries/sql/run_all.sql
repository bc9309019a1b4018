SELECT 'metrics' AS report, * FROM metrics_report
UNION ALL BY NAME
SELECT 'top_chains' AS report, * FROM chains_report
UNION ALL BY NAME
SELECT 'most_prescribed_quantities' AS report, * FROM quantities_report
