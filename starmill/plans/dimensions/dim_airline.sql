-- The business model of each carrier, by its exact name.
WITH carriers AS (
    SELECT carrier_type, unnest(names) AS airline
    FROM (VALUES
        ('Low-Cost Carrier (LCC)',
            ['Southwest Airlines Co.', 'JetBlue Airways', 'Spirit Air Lines', 'Frontier Airlines Inc.',
                'Virgin America']),
        ('Legacy Carrier', ['Delta Air Lines Inc.', 'American Airlines Inc.', 'United Air Lines Inc.',
            'US Airways Inc.']),
        ('Regional Carrier', ['Skywest Airlines Inc.', 'Atlantic Southeast Airlines', 'American Eagle Airlines Inc.']),
        ('Major Carrier', ['Hawaiian Airlines Inc.', 'Alaska Airlines Inc.'])
    ) listed(carrier_type, names)
)
SELECT sk AS airline_sk, code AS airline_code, airline AS airline_name, carrier_type
FROM (
    SELECT iata_code, airline, coalesce(carrier_type, 'Other') AS carrier_type
    FROM airlines
    LEFT JOIN carriers USING (airline)
    SEMI JOIN stg_flights ON airline_code = iata_code
    UNION ALL VALUES ('UNKNOWN', 'Unknown', 'Unknown')
)
JOIN hash_keys ON code = iata_code
