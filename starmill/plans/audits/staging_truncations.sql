WITH widths(table_name, column_name, width) AS (VALUES
    ('raw_flights', 'airline', 2), ('raw_flights', 'flight_number', 10), ('raw_flights', 'origin_airport', 5),
    ('raw_flights', 'destination_airport', 5), ('raw_flights', 'cancellation_reason', 1),
    ('raw_airports', 'iata_code', 3), ('raw_airports', 'airport', 80), ('raw_airports', 'city', 40),
    ('raw_airports', 'state', 2), ('raw_airports', 'country', 3)
), cells(column_name, raw) AS (
    SELECT name, value
    FROM (UNPIVOT raw_flights ON airline, flight_number, origin_airport, destination_airport, cancellation_reason)
    UNION ALL
    SELECT name, value FROM (UNPIVOT raw_airports ON COLUMNS(*))
)
SELECT table_name, column_name, width,
       sum(cut_rows)::BIGINT AS cut_rows,
       sum(cut_values)::BIGINT AS cut_values,
       count(*) FILTER (originals > 1) AS collisions
FROM (
    SELECT table_name, column_name, width, left(value, width),
           count(*) FILTER (length(value) > width) AS cut_rows,
           count(DISTINCT value) FILTER (length(value) > width) AS cut_values,
           count(DISTINCT value) AS originals
    FROM widths
    LEFT JOIN (SELECT column_name, trim(raw, ' ') AS value FROM cells) USING (column_name)
    GROUP BY ALL
)
GROUP BY ALL
