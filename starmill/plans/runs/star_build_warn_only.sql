WITH sizes(table_name, row_count) AS (
    SELECT 'stg_flights', count(*) FROM stg_flights
    UNION ALL SELECT 'stg_airports', count(*) FROM stg_airports
    UNION ALL SELECT 'stg_registry', count(*) FROM stg_registry
    UNION ALL SELECT 'stg_aircraft_db', count(*) FROM stg_aircraft_db
    UNION ALL SELECT 'dim_aircraft', count(*) FROM dim_aircraft
    UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
    UNION ALL SELECT 'dim_airport', count(*) FROM dim_airport
    UNION ALL SELECT 'dim_cancellation_reason', count(*) FROM dim_cancellation_reason
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_time', count(*) FROM dim_time
    UNION ALL SELECT 'fact_flights', count(*) FROM fact_flights
)
SELECT table_name, if(table_name LIKE 'stg%', 'stg', 'core') AS layer, row_count,
       (count(*) FILTER (NOT passed))::INT AS failed_checks,
       coalesce(sum(violations), 0)::BIGINT AS violations
FROM sizes
LEFT JOIN dq_report USING (table_name)
GROUP BY table_name, row_count
