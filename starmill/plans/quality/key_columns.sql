SELECT *
FROM (VALUES
    ('dim_airport', 'airport_sk', false), ('dim_airline', 'airline_sk', false), ('dim_aircraft', 'aircraft_sk', false),
    ('dim_date', 'date_sk', false), ('dim_time', 'time_sk', false),
    ('dim_cancellation_reason', 'cancel_reason_sk', false),
    ('fact_flights', 'flight_business_key', false), ('fact_flights', 'date_sk', true),
    ('fact_flights', 'time_sk', true),
    ('fact_flights', 'airline_sk', true), ('fact_flights', 'origin_airport_sk', true),
    ('fact_flights', 'dest_airport_sk', true), ('fact_flights', 'aircraft_sk', true),
    ('fact_flights', 'cancel_reason_sk', true)
) listed(table_name, column_name, is_foreign)
