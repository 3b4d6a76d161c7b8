SELECT if(origin_airport_code IN (SELECT airport_code FROM dim_airport), origin_airport_code,
           'UNKNOWN') AS airport_code,
       coalesce(time_category, 'Unknown') AS time_category,
       count(*) AS departures,
       avg(taxi_out) AS mean_taxi_out,
       avg(departure_delay) AS mean_departure_delay,
       median(departure_delay::DOUBLE) AS median_departure_delay
FROM keyed_reports
LEFT JOIN dim_time USING (time_sk)
WHERE departed
GROUP BY 1, 2
