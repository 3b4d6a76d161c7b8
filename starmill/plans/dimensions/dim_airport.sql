SELECT sk AS airport_sk, code AS airport_code, airport_name, city, state, country
FROM (SELECT * FROM stg_airports UNION ALL VALUES ('UNKNOWN', 'Unknown', 'Unknown', 'Unknown', 'Unknown'))
JOIN hash_keys ON code = iata_code
