-- Staged rows and fact rows, each with the rules about measures that it breaks.
SELECT *,
       [weather_delay, airline_delay, late_aircraft_delay, security_delay, air_system_delay] AS causes,
       list_count(causes || [taxi_in, arrival_delay]) AS arrival_measures,
       is_cancelled = 1 AND arrival_measures + list_count([taxi_out, departure_delay]) > 0 AS bad_cancelled_measures,
       is_diverted = 1 AND arrival_measures > 0 AS bad_diverted_measures,
       arrival_delay >= 15 AND arrival_delay <> list_sum(causes) AS bad_delay_sum,
       coalesce(arrival_delay, 0) < 15 AND (list_min(causes) < 0 OR list_max(causes) > 0) AS bad_minor_delays,
       coalesce(distance, 0) <= 0 AS bad_distance
FROM (
    SELECT 'fact_flights' AS table_name, * FROM fact_flights
    UNION ALL BY NAME
    SELECT 'stg_flights' AS table_name, * FROM keyed_reports
)
