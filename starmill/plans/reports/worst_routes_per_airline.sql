SELECT airline_code,
       row_number() OVER (
           PARTITION BY airline_code ORDER BY sum(arrival_delay) DESC, origin_airport_code, dest_airport_code
       )::INT AS position,
       origin_airport_code, dest_airport_code,
       count(*) AS late_flights,
       sum(arrival_delay)::DECIMAL(20, 2) AS late_minutes
FROM keyed_reports
WHERE completed AND arrival_delay >= 15 AND (airline_code || origin_airport_code || dest_airport_code) IS NOT NULL
GROUP BY airline_code, origin_airport_code, dest_airport_code
QUALIFY position <= 5
