WITH meanings(code, meaning) AS (VALUES
    ('A', 'Airline'), ('B', 'Weather'), ('C', 'National Air System'), ('D', 'Security'),
    ('NOT_CANCELLED', 'Not Cancelled')
)
SELECT DISTINCT sk AS cancel_reason_sk, cancellation_reason_code AS reason_code,
       coalesce(meaning, 'Unknown') AS reason_description
FROM stg_flights
JOIN hash_keys ON code = coalesce(cancellation_reason_code, 'NOT_CANCELLED')
LEFT JOIN meanings USING (code)
