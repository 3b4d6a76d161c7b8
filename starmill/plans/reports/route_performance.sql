WITH cities AS (SELECT airport_code AS code, min(city) AS city FROM dim_airport GROUP BY ALL)
SELECT origin.code AS origin_code, destination.code AS dest_code, origin.city AS origin_city,
       destination.city AS dest_city,
       count(*) AS flights,
       count(DISTINCT airline_code) AS airline_count,
       avg(air_time) FILTER (has_arrived) AS mean_air_time,
       avg(arrival_delay) FILTER (has_arrived) AS mean_arrival_delay
FROM (
    SELECT *,
           if(origin_airport_code IN (SELECT code FROM cities), origin_airport_code, 'UNKNOWN') AS origin_member,
           if(dest_airport_code IN (SELECT code FROM cities), dest_airport_code, 'UNKNOWN') AS dest_member
    FROM keyed_reports
)
JOIN cities origin ON origin.code = origin_member
JOIN cities destination ON destination.code = dest_member
GROUP BY ALL
