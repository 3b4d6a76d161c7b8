SELECT DISTINCT origin_airport_code, flight_date,
       count(*) OVER that_day AS departures,
       avg(departure_delay) OVER that_day AS mean_delay,
       count(*) OVER that_week AS departures_7d,
       avg(departure_delay) OVER that_week AS mean_delay_7d
FROM keyed_reports
WHERE departed AND flight_date IS NOT NULL AND origin_airport_code IS NOT NULL AND departure_delay IS NOT NULL
WINDOW that_day AS (PARTITION BY origin_airport_code, flight_date),
       that_week AS (PARTITION BY origin_airport_code ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
