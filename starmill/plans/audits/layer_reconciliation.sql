SELECT trunc(date_sk / 100)::INT AS year_month,
       count(*) FILTER (staged) AS staged_rows,
       count(*) FILTER (NOT staged) AS fact_rows,
       count(DISTINCT flight_business_key) FILTER (NOT staged) AS distinct_flights,
       coalesce(sum(distance) FILTER (staged), 0)::BIGINT AS staged_distance,
       coalesce(sum(distance) FILTER (NOT staged), 0)::BIGINT AS fact_distance,
       staged_rows = fact_rows AND staged_distance = fact_distance AS balanced
FROM (
    SELECT true AS staged, date_sk, flight_business_key, distance FROM keyed_reports
    UNION ALL
    SELECT false, date_sk, flight_business_key, distance FROM fact_flights
)
GROUP BY year_month
