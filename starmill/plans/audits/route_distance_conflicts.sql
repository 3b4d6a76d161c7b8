SELECT *,
       first_value(distance) OVER (
           PARTITION BY origin_airport_code, dest_airport_code
           ORDER BY distance > 0 DESC NULLS LAST, flights DESC, distance
       ) AS usual_distance
FROM (
    SELECT origin_airport_code, dest_airport_code, distance, count(*) AS flights
    FROM stg_flights
    WHERE origin_airport_code IS NOT NULL AND dest_airport_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY usual_distance > 0 AND distance IS DISTINCT FROM usual_distance
