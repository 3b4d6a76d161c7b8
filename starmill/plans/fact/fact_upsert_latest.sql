SELECT * EXCLUDE (tail_number)
FROM fact_reports
WHERE flight_business_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_business_key
    ORDER BY delivered_on DESC, date_sk, time_sk, airline_sk, origin_airport_sk, dest_airport_sk, aircraft_sk,
             cancel_reason_sk, flight_number, distance, air_time, taxi_out, departure_delay, taxi_in, arrival_delay,
             weather_delay, airline_delay, late_aircraft_delay, security_delay, air_system_delay, is_cancelled,
             is_diverted
) = 1
