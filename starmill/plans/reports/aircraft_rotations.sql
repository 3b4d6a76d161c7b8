SELECT tail_number, flight_business_key, flight_date,
       row_number() OVER legs::INT AS leg_no,
       departure_delay, arrival_delay,
       lag(arrival_delay) OVER legs AS inbound_delay,
       lag(destination) OVER legs = origin AS connected
FROM (
    SELECT tail_number, flight_business_key, flight_date,
           min(origin_airport_code) AS origin,
           min(dest_airport_code) AS destination,
           max(departure_delay) AS departure_delay,
           max(arrival_delay) FILTER (completed) AS arrival_delay
    FROM keyed_reports
    WHERE departed AND flight_date IS NOT NULL AND flight_business_key IS NOT NULL
      AND tail_number IN (SELECT tail_number FROM stg_registry UNION SELECT tail_number FROM stg_aircraft_db)
    GROUP BY ALL
)
WINDOW legs AS (PARTITION BY tail_number, flight_date ORDER BY flight_business_key)
