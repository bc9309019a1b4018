SELECT * FROM chains_report
