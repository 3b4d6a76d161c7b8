WITH airports AS (SELECT DISTINCT ON (airport_code) * FROM dim_airport ORDER BY ALL)
SELECT flight_business_key,
       coalesce(season, 'Unknown') AS season,
       coalesce(time_category, 'Unknown') AS time_category,
       coalesce(airline_name, 'Unknown') AS airline_name,
       coalesce(carrier_type, 'Unknown') AS carrier_type,
       coalesce(origin.city, 'Unknown') AS origin_city,
       coalesce(destination.city, 'Unknown') AS dest_city,
       coalesce(manufacturer, 'Unknown') AS manufacturer,
       coalesce(year_built_category, 'Unknown') AS year_built_category,
       coalesce(seat_count_category, 'Unknown') AS seat_count_category,
       reason_description,
       if(departed, departure_delay, NULL) AS departure_delay,
       if(completed, arrival_delay, NULL) AS arrival_delay,
       is_cancelled, is_diverted
FROM keyed_reports
LEFT JOIN (SELECT DISTINCT date_sk AS member, season FROM dim_date) ON member = if(flight_date IS NULL, NULL, date_sk)
LEFT JOIN dim_time USING (time_sk)
LEFT JOIN dim_airline USING (airline_code)
LEFT JOIN airports origin ON origin.airport_code = origin_airport_code
LEFT JOIN airports destination ON destination.airport_code = dest_airport_code
LEFT JOIN chosen_aircraft USING (tail_number)
LEFT JOIN dim_cancellation_reason ON reason_code IS NOT DISTINCT FROM cancellation_reason_code
