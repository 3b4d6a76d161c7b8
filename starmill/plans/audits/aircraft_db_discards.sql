SELECT outcome, count(*) AS row_count FROM judged_database_entries GROUP BY outcome
