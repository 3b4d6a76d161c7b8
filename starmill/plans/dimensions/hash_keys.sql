-- The surrogate key of every code that any table may need one for.
SELECT code,
       h[7:8] || h[5:6] || h[3:4] || h[1:2] || '-' || h[11:12] || h[9:10] || '-' || h[15:16] || h[13:14]
           || '-' || h[17:20] || '-' || h[21:32] AS sk
FROM (
    SELECT code, upper(md5(code)) AS h
    FROM (
        SELECT unnest([airline_code, tail_number, cancellation_reason_code]) AS code FROM stg_flights
        UNION SELECT iata_code FROM stg_airports
        UNION SELECT unnest(['UNKNOWN', 'NOT_CANCELLED'])
    )
    WHERE code IS NOT NULL
)
