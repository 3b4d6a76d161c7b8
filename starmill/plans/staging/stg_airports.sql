SELECT left(trim(iata_code, ' '), 3) AS iata_code,
       left(trim(airport, ' '), 80) AS airport_name,
       left(trim(city, ' '), 40) AS city,
       left(trim(state, ' '), 2) AS state,
       left(trim(country, ' '), 3) AS country
FROM raw_airports
WHERE iata_code IS NOT NULL
