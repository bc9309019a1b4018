SELECT * FROM quantities_report
