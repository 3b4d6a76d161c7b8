SELECT * EXCLUDE (delivered_on, tail_number) FROM fact_reports
