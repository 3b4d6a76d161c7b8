-- Fact rows, each still with the delivery day and the tail of its report.
WITH fallback AS (SELECT sk FROM hash_keys WHERE code = 'UNKNOWN')
SELECT flight_business_key, date_sk, time_sk,
       carrier.sk AS airline_sk,
       coalesce(origin.airport_sk, (SELECT sk FROM fallback)) AS origin_airport_sk,
       coalesce(destination.airport_sk, (SELECT sk FROM fallback)) AS dest_airport_sk,
       coalesce(dim_aircraft.aircraft_sk, (SELECT sk FROM fallback)) AS aircraft_sk,
       reason.sk AS cancel_reason_sk,
       flight_number, distance, air_time,
       if(departed, taxi_out, NULL) AS taxi_out,
       if(departed, departure_delay, NULL) AS departure_delay,
       if(completed, taxi_in, NULL) AS taxi_in,
       if(completed, arrival_delay, NULL) AS arrival_delay,
       if(completed, ifnull(weather_delay, 0.00), NULL) AS weather_delay,
       if(completed, ifnull(airline_delay, 0.00), NULL) AS airline_delay,
       if(completed, ifnull(late_aircraft_delay, 0.00), NULL) AS late_aircraft_delay,
       if(completed, ifnull(security_delay, 0.00), NULL) AS security_delay,
       if(completed, ifnull(air_system_delay, 0.00), NULL) AS air_system_delay,
       is_cancelled, is_diverted, delivered_on, tail_number
FROM keyed_reports
JOIN hash_keys carrier ON carrier.code = coalesce(airline_code, 'UNKNOWN')
JOIN hash_keys reason ON reason.code = coalesce(cancellation_reason_code, 'NOT_CANCELLED')
LEFT JOIN dim_airport origin ON origin.airport_code = origin_airport_code
LEFT JOIN dim_airport destination ON destination.airport_code = dest_airport_code
LEFT JOIN dim_aircraft USING (tail_number)
