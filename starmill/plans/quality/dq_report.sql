WITH checks(table_name, check_name, column_name) AS (
    SELECT table_name, unnest(['not_null', if(is_foreign, 'relationships', 'unique')]), column_name FROM key_columns
    UNION ALL VALUES
        ('dim_date', 'accepted_values', 'season'), ('dim_time', 'accepted_values', 'time_category'),
        ('dim_cancellation_reason', 'accepted_values', 'reason_code'),
        ('fact_flights', 'accepted_values', 'is_cancelled'), ('fact_flights', 'accepted_values', 'is_diverted'),
        ('dim_aircraft', 'seat_count', '*'), ('dim_aircraft', 'year_built', '*'),
        ('fact_flights', 'cancelled_measures', '*'), ('fact_flights', 'diverted_measures', '*'),
        ('fact_flights', 'delay_sum', '*'), ('fact_flights', 'minor_delays', '*'), ('fact_flights', 'distance', '*')
), findings(table_name, check_name, column_name, weight) AS (
    SELECT table_name, 'unique', column_name, 1 FROM dq_unique
    UNION ALL SELECT table_name, 'not_null', column_name, null_rows FROM dq_not_null
    UNION ALL SELECT table_name, 'accepted_values', column_name, 1 FROM dq_accepted_values
    UNION ALL SELECT 'fact_flights', 'relationships', column_name, fact_rows FROM dq_relationships
    UNION ALL SELECT 'dim_aircraft', 'seat_count', '*', 1 FROM dq_seat_count
    UNION ALL SELECT 'dim_aircraft', 'year_built', '*', 1 FROM dq_year_built
    UNION ALL SELECT table_name, 'cancelled_measures', '*', 1 FROM dq_cancelled_measures
    UNION ALL SELECT table_name, 'diverted_measures', '*', 1 FROM dq_diverted_measures
    UNION ALL SELECT 'fact_flights', 'delay_sum', '*', 1 FROM dq_delay_sum
    UNION ALL SELECT 'fact_flights', 'minor_delays', '*', 1 FROM dq_minor_delays
    UNION ALL SELECT 'fact_flights', 'distance', '*', 1 FROM dq_distance
)
SELECT table_name, check_name, column_name, coalesce(sum(weight), 0)::BIGINT AS violations, violations = 0 AS passed
FROM checks
LEFT JOIN findings USING (table_name, check_name, column_name)
GROUP BY table_name, check_name, column_name
