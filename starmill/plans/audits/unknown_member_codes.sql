SELECT role, code, count(*) AS flights, min(delivered_on) AS first_delivered, max(delivered_on) AS last_delivered
FROM (
    SELECT 'origin' AS role, origin_airport_code AS code, delivered_on
    FROM staged_reports ANTI JOIN dim_airport ON airport_code = origin_airport_code
    UNION ALL
    SELECT 'dest', dest_airport_code, delivered_on FROM staged_reports
    ANTI JOIN dim_airport ON airport_code = dest_airport_code
    UNION ALL
    SELECT 'aircraft', tail_number, delivered_on FROM staged_reports ANTI JOIN dim_aircraft USING (tail_number)
    UNION ALL
    SELECT 'airline', airline_code, delivered_on FROM staged_reports ANTI JOIN dim_airline USING (airline_code)
)
GROUP BY ALL
