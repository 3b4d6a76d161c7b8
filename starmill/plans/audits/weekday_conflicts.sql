SELECT flight_date, day_of_week AS reported_day, isodow(flight_date)::INT AS calendar_day, count(*) AS flights
FROM keyed_reports
WHERE flight_date IS NOT NULL AND day_of_week IS DISTINCT FROM isodow(flight_date)
GROUP BY ALL
