-- Cleaned flight reports with their delivery day.
SELECT year, month, day, day_of_week,
       left(trim(airline, ' '), 2) AS airline_code,
       left(trim(flight_number, ' '), 10) AS flight_number,
       CASE WHEN mark LIKE 'N%' THEN mark ELSE 'N' || mark END AS tail_number,
       left(trim(origin_airport, ' '), 5) AS origin_airport_code,
       left(trim(destination_airport, ' '), 5) AS dest_airport_code,
       hhmm // 100 AS scheduled_hour,
       hhmm % 100 AS scheduled_minute,
       distance,
       TRY_CAST(air_time::VARCHAR AS DECIMAL(10, 2)) AS air_time,
       TRY_CAST(taxi_out::VARCHAR AS DECIMAL(10, 2)) AS taxi_out,
       TRY_CAST(taxi_in::VARCHAR AS DECIMAL(10, 2)) AS taxi_in,
       TRY_CAST(arrival_delay::VARCHAR AS DECIMAL(10, 2)) AS arrival_delay,
       TRY_CAST(departure_delay::VARCHAR AS DECIMAL(10, 2)) AS departure_delay,
       (cancelled <> 0)::INT AS is_cancelled,
       (diverted <> 0)::INT AS is_diverted,
       left(trim(cancellation_reason, ' '), 1) AS cancellation_reason_code,
       TRY_CAST(air_system_delay::VARCHAR AS DECIMAL(10, 2)) AS air_system_delay,
       TRY_CAST(security_delay::VARCHAR AS DECIMAL(10, 2)) AS security_delay,
       TRY_CAST(airline_delay::VARCHAR AS DECIMAL(10, 2)) AS airline_delay,
       TRY_CAST(late_aircraft_delay::VARCHAR AS DECIMAL(10, 2)) AS late_aircraft_delay,
       TRY_CAST(weather_delay::VARCHAR AS DECIMAL(10, 2)) AS weather_delay,
       delivered_on
FROM (
    SELECT *,
           upper(replace(trim(left(tail_number, 30), ' '), 'ß', 'SS')) AS mark,
           CASE WHEN scheduled_departure >= 0 THEN TRY_CAST(trunc(scheduled_departure) % 10000 AS INT) END AS hhmm
    FROM raw_flights
)
