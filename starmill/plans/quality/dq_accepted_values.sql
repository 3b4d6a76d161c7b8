SELECT *, count(*) AS occurrences
FROM (
    SELECT 'dim_date' AS table_name, 'season' AS column_name, season AS value
    FROM dim_date WHERE season NOT IN ('Spring', 'Summer', 'Autumn', 'Winter')
    UNION ALL
    SELECT 'dim_time', 'time_category', time_category
    FROM dim_time WHERE time_category NOT IN ('Morning', 'Afternoon', 'Evening', 'Night')
    UNION ALL
    SELECT 'dim_cancellation_reason', 'reason_code', reason_code
    FROM dim_cancellation_reason WHERE reason_code NOT IN ('A', 'B', 'C', 'D')
    UNION ALL
    SELECT 'fact_flights', 'is_cancelled', is_cancelled::VARCHAR FROM fact_flights WHERE is_cancelled NOT IN (0, 1)
    UNION ALL
    SELECT 'fact_flights', 'is_diverted', is_diverted::VARCHAR FROM fact_flights WHERE is_diverted NOT IN (0, 1)
)
GROUP BY ALL
