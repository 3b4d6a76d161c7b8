SELECT table_name, flight_business_key FROM judged_measures WHERE bad_cancelled_measures
