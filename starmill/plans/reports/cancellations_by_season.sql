SELECT season, reason_description, count(*) AS cancelled, season_flights, count(*) / season_flights AS rate
FROM (SELECT *, count(*) OVER (PARTITION BY season) AS season_flights FROM flight_report_table)
WHERE is_cancelled = 1
GROUP BY season, reason_description, season_flights
