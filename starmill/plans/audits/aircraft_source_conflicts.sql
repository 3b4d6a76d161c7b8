SELECT DISTINCT *
FROM (
    SELECT tail_number,
           unnest(['manufacturer', 'model']) AS attribute,
           unnest([official.manufacturer, official.model]) AS registry_value,
           unnest([volunteered.manufacturer, volunteered.model]) AS db_value
    FROM stg_registry official
    JOIN stg_aircraft_db volunteered USING (tail_number)
)
WHERE registry_value <> db_value
