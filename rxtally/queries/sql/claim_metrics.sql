SELECT * FROM metrics_report
