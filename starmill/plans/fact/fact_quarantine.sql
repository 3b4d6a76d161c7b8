SELECT *
FROM (
    SELECT flight_business_key,
           concat_ws(',',
               CASE WHEN bad_delay_sum THEN 'delay_sum' END,
               CASE WHEN bad_distance THEN 'distance' END,
               CASE WHEN bad_minor_delays THEN 'minor_delays' END,
               CASE WHEN flight_business_key IS NULL THEN 'null_key' END,
               CASE WHEN (date_sk IS NOT NULL AND date_sk NOT IN (SELECT date_sk FROM dim_date))
                      OR (time_sk IS NOT NULL AND time_sk NOT IN (SELECT time_sk FROM dim_time))
                      OR airline_sk NOT IN (SELECT airline_sk FROM dim_airline)
                      OR origin_airport_sk NOT IN (SELECT airport_sk FROM dim_airport)
                      OR dest_airport_sk NOT IN (SELECT airport_sk FROM dim_airport)
                      OR aircraft_sk NOT IN (SELECT aircraft_sk FROM dim_aircraft)
                      OR cancel_reason_sk NOT IN (SELECT cancel_reason_sk FROM dim_cancellation_reason)
                          THEN 'orphan' END,
               CASE WHEN count(flight_business_key) OVER (PARTITION BY flight_business_key) > 1 THEN 'repeated_key' END
           ) AS faults
    FROM judged_measures
    WHERE table_name = 'fact_flights'
)
WHERE faults <> ''
