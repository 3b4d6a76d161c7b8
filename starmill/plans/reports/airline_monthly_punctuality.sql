SELECT airline_code, year, month, coalesce(airline, 'Unknown') AS airline_name,
       count(*) AS flights,
       count(*) FILTER (is_cancelled = 1) AS cancelled,
       count(*) FILTER (is_diverted = 1) AS diverted,
       count(*) FILTER (has_arrived) AS arrived,
       avg((arrival_delay < 15)::INT) FILTER (has_arrived) AS on_time_share,
       avg(arrival_delay) FILTER (has_arrived) AS mean_arrival_delay
FROM keyed_reports
LEFT JOIN airlines ON iata_code = airline_code
GROUP BY ALL
