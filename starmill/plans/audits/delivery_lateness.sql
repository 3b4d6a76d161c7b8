SELECT airline_code, year, month,
       count(*) AS reports,
       count(*) FILTER (delivered_on - flight_date <= 2) AS within_2_days,
       count(*) FILTER (delivered_on - flight_date <= 30) AS within_30_days,
       max(delivered_on - flight_date)::INT AS max_lag,
       avg(delivered_on - flight_date) AS mean_lag
FROM keyed_reports
WHERE flight_date IS NOT NULL
GROUP BY ALL
