-- Every value of every key column as text; foreign keys come with the dimension that they point to.
SELECT 'dim_airport' AS table_name, 'airport_sk' AS column_name, NULL::VARCHAR AS parent_table, airport_sk AS value
FROM dim_airport
UNION ALL SELECT 'dim_airline', 'airline_sk', NULL, airline_sk FROM dim_airline
UNION ALL SELECT 'dim_aircraft', 'aircraft_sk', NULL, aircraft_sk FROM dim_aircraft
UNION ALL SELECT 'dim_date', 'date_sk', NULL, date_sk::VARCHAR FROM dim_date
UNION ALL SELECT 'dim_time', 'time_sk', NULL, time_sk::VARCHAR FROM dim_time
UNION ALL SELECT 'dim_cancellation_reason', 'cancel_reason_sk', NULL, cancel_reason_sk FROM dim_cancellation_reason
UNION ALL SELECT 'fact_flights', 'flight_business_key', NULL, flight_business_key FROM fact_flights
UNION ALL SELECT 'fact_flights', 'date_sk', 'dim_date', date_sk::VARCHAR FROM fact_flights
UNION ALL SELECT 'fact_flights', 'time_sk', 'dim_time', time_sk::VARCHAR FROM fact_flights
UNION ALL SELECT 'fact_flights', 'airline_sk', 'dim_airline', airline_sk FROM fact_flights
UNION ALL SELECT 'fact_flights', 'origin_airport_sk', 'dim_airport', origin_airport_sk FROM fact_flights
UNION ALL SELECT 'fact_flights', 'dest_airport_sk', 'dim_airport', dest_airport_sk FROM fact_flights
UNION ALL SELECT 'fact_flights', 'aircraft_sk', 'dim_aircraft', aircraft_sk FROM fact_flights
UNION ALL SELECT 'fact_flights', 'cancel_reason_sk', 'dim_cancellation_reason', cancel_reason_sk FROM fact_flights
