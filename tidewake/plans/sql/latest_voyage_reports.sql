SELECT * FROM ({latest_reports}) lr
