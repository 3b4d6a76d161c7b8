SELECT coalesce(carrier, 'ALL') AS carrier_type, coalesce(time_of_year, 'ALL') AS season,
       coalesce(time_of_day, 'ALL') AS time_category,
       count(*) AS flights,
       count(*) FILTER (is_cancelled = 1) AS cancelled,
       count(*) FILTER (arrival_delay >= 15) AS late,
       sum(arrival_delay)::DECIMAL(20, 2) AS arrival_minutes
FROM (
    SELECT is_cancelled, arrival_delay,
           coalesce(carrier_type, 'Unknown') AS carrier,
           coalesce(season, 'Unknown') AS time_of_year,
           coalesce(time_category, 'Unknown') AS time_of_day
    FROM fact_flights
    LEFT JOIN dim_airline USING (airline_sk)
    LEFT JOIN (SELECT DISTINCT date_sk, season FROM dim_date) USING (date_sk)
    LEFT JOIN dim_time USING (time_sk)
)
GROUP BY CUBE (carrier, time_of_year, time_of_day)
HAVING count(*) > 0
