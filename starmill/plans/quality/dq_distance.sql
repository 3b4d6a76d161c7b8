SELECT flight_business_key FROM judged_measures WHERE table_name = 'fact_flights' AND bad_distance
