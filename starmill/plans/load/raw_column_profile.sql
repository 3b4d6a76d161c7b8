WITH declared AS (
    SELECT 'raw_flights' AS table_name, (SELECT count(*) FROM raw_flights) AS row_count, * FROM (DESCRIBE raw_flights)
    UNION ALL SELECT 'raw_airports', (SELECT count(*) FROM raw_airports), * FROM (DESCRIBE raw_airports)
    UNION ALL SELECT 'raw_registry', (SELECT count(*) FROM raw_registry), * FROM (DESCRIBE raw_registry)
    UNION ALL SELECT 'raw_aircraft_db', (SELECT count(*) FROM raw_aircraft_db), * FROM (DESCRIBE raw_aircraft_db)
), cells(table_name, column_name, value) AS (
    SELECT 'raw_flights', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM raw_flights) ON COLUMNS(*))
    UNION ALL SELECT 'raw_airports', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM raw_airports) ON COLUMNS(*))
    UNION ALL SELECT 'raw_registry', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM raw_registry) ON COLUMNS(*))
    UNION ALL SELECT 'raw_aircraft_db', * FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM raw_aircraft_db) ON COLUMNS(*))
)
SELECT table_name, column_name, row_count,
       row_count - count(value) AS null_rows,
       count(DISTINCT if(column_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_values,
       CASE column_type WHEN 'VARCHAR' THEN count(*) FILTER (value LIKE ' %' OR value LIKE '% ') END AS padded_rows,
       CASE column_type WHEN 'VARCHAR' THEN max(length(value))::INT END AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, column_type
