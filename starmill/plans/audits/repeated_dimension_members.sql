SELECT 'dim_airport' AS dimension, airport_code AS code, count(*) AS members, count(DISTINCT member) AS versions,
       (SELECT count(*) FROM stg_flights WHERE airport_code IN (origin_airport_code, dest_airport_code)) AS flights
FROM dim_airport member
GROUP BY airport_code
HAVING count(*) > 1
UNION ALL
SELECT 'dim_aircraft', tail_number, count(*), count(DISTINCT member),
       (SELECT count(*) FROM stg_flights WHERE stg_flights.tail_number = member.tail_number)
FROM dim_aircraft member
GROUP BY tail_number
HAVING count(*) > 1
