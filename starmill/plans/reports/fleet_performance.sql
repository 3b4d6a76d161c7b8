SELECT manufacturer, year_built_category, seat_count_category,
       count(DISTINCT aircraft_sk) AS aircraft,
       count(*) AS flights,
       sum(if(has_arrived AND seat_count > 0 AND distance > 0, seat_count::BIGINT * distance, 0))::BIGINT AS seat_miles,
       avg(arrival_delay) FILTER (has_arrived) AS mean_arrival_delay
FROM (SELECT *, if(tail_number IN (SELECT tail_number FROM dim_aircraft), tail_number, 'UNKNOWN') AS member
    FROM keyed_reports)
JOIN chosen_aircraft ON chosen_aircraft.tail_number = member
GROUP BY ALL
