SELECT flight_business_key, arrival_delay, weather_delay, airline_delay, late_aircraft_delay, security_delay,
       air_system_delay
FROM judged_measures
WHERE table_name = 'fact_flights' AND bad_delay_sum
