SELECT * EXCLUDE (delivered_on) FROM staged_reports
