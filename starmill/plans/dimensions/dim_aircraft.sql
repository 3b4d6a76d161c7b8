-- The register's codes, and the reporting classes with their inclusive bounds.
WITH engines(engine_code, label) AS (VALUES
    (0, 'None'), (1, 'Reciprocating'), (2, 'Turbo-prop'), (3, 'Turbo-shaft'), (4, 'Turbo-jet'), (5, 'Turbo-fan'),
    (6, 'Ramjet'), (7, '2 Cycle'), (8, '4 Cycle'), (10, 'Electric'), (11, 'Rotary')
), weights(weight_code, label) AS (VALUES
    ('CLASS 1', 'Up to 12,499 lbs'), ('CLASS 2', '12,500 - 19,999 lbs'), ('CLASS 3', '20,000+ lbs'),
    ('CLASS 4', 'UAV up to 55 lbs')
), ages(low, high, label) AS (VALUES
    (0, 1969, 'Old (Pre-1970)'), (1970, 1999, 'Legacy (1970-1999)'), (2000, 2015, 'Modern (2000-2015)'),
    (2016, 9999, 'Next-Gen (2016+)')
), sizes(low, high, label) AS (VALUES
    (-2147483648, 3, 'Ultra Light (1-3 seats)'), (4, 20, 'Light (4-20 seats)'), (21, 100, 'Regional (21-100 seats)'),
    (101, 250, 'Narrowbody (100-250 seats)'), (251, 400, 'Widebody (250-400 seats)'),
    (401, 2147483647, 'Jumbo Jet (400+ seats)')
), members AS (
    SELECT * FROM aircraft_merged SEMI JOIN stg_flights USING (tail_number)
    UNION ALL BY NAME
    SELECT 'UNKNOWN' AS tail_number, 'Unknown' AS manufacturer, 'Unknown' AS model
)
SELECT sk AS aircraft_sk, tail_number, manufacturer, model, year_built, seat_count,
       coalesce(engines.label, 'Unknown') AS engine_type,
       coalesce(weights.label, 'Unknown') AS weight_class,
       coalesce(ages.label, 'Unknown') AS year_built_category,
       coalesce(sizes.label, 'Unknown') AS seat_count_category
FROM members
JOIN hash_keys ON code = tail_number
LEFT JOIN engines USING (engine_code)
LEFT JOIN weights USING (weight_code)
LEFT JOIN ages ON year_built BETWEEN ages.low AND ages.high
LEFT JOIN sizes ON seat_count BETWEEN sizes.low AND sizes.high
