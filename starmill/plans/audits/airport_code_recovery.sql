WITH ends AS (
    SELECT *, code IN (SELECT airport_code FROM dim_airport) AS listed
    FROM (
        SELECT airline_code, flight_number, distance,
               unnest(['origin', 'dest']) AS route_end, unnest([origin_airport_code, dest_airport_code]) AS code
        FROM stg_flights
    )
    WHERE code IS NOT NULL
), usual AS (
    SELECT airline_code, flight_number, distance, route_end, code AS likely_code
    FROM ends
    WHERE listed
    GROUP BY airline_code, flight_number, distance, route_end, code
    QUALIFY row_number() OVER (PARTITION BY airline_code, flight_number, distance, route_end
        ORDER BY count(*) DESC, code) = 1
)
SELECT code,
       sum(count(*)) OVER (PARTITION BY code)::BIGINT AS flights,
       likely_code,
       count(likely_code) AS votes,
       votes / nullif(sum(votes) OVER (PARTITION BY code), 0) AS vote_share
FROM ends
LEFT JOIN usual USING (airline_code, flight_number, distance, route_end)
WHERE NOT listed
GROUP BY code, likely_code
QUALIFY row_number() OVER (PARTITION BY code ORDER BY votes DESC, likely_code) = 1
