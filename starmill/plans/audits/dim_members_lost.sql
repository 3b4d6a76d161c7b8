-- A member survives the rebuild exactly if a recent report uses it.
WITH recent AS (
    SELECT * FROM keyed_reports WHERE delivered_on >= DATE '2024-09-01'
), survivors(parent_table, value) AS (
    SELECT 'dim_date', date_sk::VARCHAR FROM recent WHERE flight_date IS NOT NULL
    UNION SELECT 'dim_time', time_sk::VARCHAR FROM recent
    UNION SELECT 'dim_airline', sk FROM recent JOIN hash_keys ON code = airline_code
    UNION SELECT 'dim_aircraft', sk FROM recent JOIN hash_keys ON code = tail_number
    UNION SELECT 'dim_cancellation_reason', sk
        FROM recent JOIN hash_keys ON code = coalesce(cancellation_reason_code, 'NOT_CANCELLED')
    UNION SELECT unnest(['dim_airline', 'dim_aircraft']), sk FROM hash_keys WHERE code = 'UNKNOWN'
)
SELECT parent_table AS dimension, value AS member_key, count(*) AS fact_rows
FROM key_values
ANTI JOIN survivors USING (parent_table, value)
ANTI JOIN dq_relationships USING (parent_table, value)
WHERE parent_table <> 'dim_airport' AND value IS NOT NULL
GROUP BY ALL
