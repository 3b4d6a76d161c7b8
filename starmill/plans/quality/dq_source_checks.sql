WITH source_keys(table_name, column_name, value) AS (
    SELECT 'raw_airports', 'iata_code', iata_code FROM raw_airports
    UNION ALL SELECT 'raw_registry', 'n_number', n_number FROM raw_registry
    UNION ALL SELECT 'raw_aircraft_db', 'registration', registration FROM raw_aircraft_db
), verdicts(table_name, check_name, column_name, value, is_bad) AS (
    SELECT table_name, 'unique', column_name, value, count(value) OVER (PARTITION BY table_name, value) > 1
    FROM source_keys
    UNION ALL SELECT table_name, 'not_null', column_name, value, value IS NULL FROM source_keys
    UNION ALL
    SELECT 'raw_flights', check_name, column_name, value, value IS NOT NULL AND is_good IS NOT TRUE
    FROM (
        SELECT 'accepted_values', 'cancelled', cancelled::VARCHAR, cancelled IN (0, 1) FROM raw_flights
        UNION ALL SELECT 'accepted_values', 'diverted', diverted::VARCHAR, diverted IN (0, 1) FROM raw_flights
        UNION ALL SELECT 'accepted_values', 'cancellation_reason', cancellation_reason,
                         cancellation_reason IN ('A', 'B', 'C', 'D') FROM raw_flights
        UNION ALL SELECT 'relationships', 'airline', airline, airline IN (SELECT iata_code FROM airlines)
            FROM raw_flights
        UNION ALL SELECT 'relationships', 'origin_airport', origin_airport,
                         origin_airport IN (SELECT iata_code FROM raw_airports) FROM raw_flights
        UNION ALL SELECT 'relationships', 'destination_airport', destination_airport,
                         destination_airport IN (SELECT iata_code FROM raw_airports) FROM raw_flights
    ) coded(check_name, column_name, value, is_good)
), checks(table_name, check_name, column_name) AS (
    SELECT 'raw_airports', unnest(['unique', 'not_null']), 'iata_code'
    UNION ALL SELECT 'raw_registry', unnest(['unique', 'not_null']), 'n_number'
    UNION ALL SELECT 'raw_aircraft_db', unnest(['unique', 'not_null']), 'registration'
    UNION ALL SELECT 'raw_flights', 'accepted_values', unnest(['cancelled', 'diverted', 'cancellation_reason'])
    UNION ALL SELECT 'raw_flights', 'relationships', unnest(['airline', 'origin_airport', 'destination_airport'])
)
SELECT table_name, check_name, column_name,
       count(*) FILTER (is_bad) AS bad_rows, count(DISTINCT value) FILTER (is_bad) AS bad_values, bad_rows = 0 AS passed
FROM checks
LEFT JOIN verdicts USING (table_name, check_name, column_name)
GROUP BY table_name, check_name, column_name
