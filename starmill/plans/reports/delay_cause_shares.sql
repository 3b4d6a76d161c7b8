SELECT *, minutes::DOUBLE / nullif(sum(minutes) OVER (PARTITION BY carrier_type), 0)::DOUBLE AS share
FROM (
    SELECT carrier_type, cause, sum(coalesce(booked, 0))::DECIMAL(20, 2) AS minutes,
           count(*) FILTER (booked > 0) AS flights
    FROM (
        SELECT coalesce(carrier_type, 'Unknown') AS carrier_type,
               unnest(['weather', 'airline', 'late_aircraft', 'security', 'air_system']) AS cause,
               unnest([weather_delay, airline_delay, late_aircraft_delay, security_delay, air_system_delay]) AS booked
        FROM keyed_reports
        LEFT JOIN dim_airline USING (airline_code)
        WHERE completed AND arrival_delay >= 15
    )
    GROUP BY ALL
)
