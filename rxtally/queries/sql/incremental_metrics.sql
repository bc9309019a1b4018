SELECT * FROM all_time_metrics
