SELECT tail_number,
       coalesce(official.manufacturer, volunteered.manufacturer, 'Unknown') AS manufacturer,
       coalesce(official.model, volunteered.model, 'Unknown') AS model,
       engine_type AS engine_code,
       coalesce(weight_class, 'Unknown') AS weight_code,
       year_built,
       seat_count,
       CASE WHEN official.tail_number IS NULL THEN 'database'
            WHEN volunteered.tail_number IS NULL THEN 'registry'
            ELSE 'both' END AS found_in
FROM stg_registry official
FULL JOIN stg_aircraft_db volunteered USING (tail_number)
