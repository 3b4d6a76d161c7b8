-- The fields of each source in file order, with the type of those that are loaded as numbers.
SELECT source, position::INT AS position, name,
       CASE WHEN name IN ('YEAR', 'MONTH', 'DAY', 'DAY_OF_WEEK', 'DISTANCE', 'DIVERTED', 'CANCELLED', 'TYPE-ENG',
           'NO-SEATS')
            THEN 'int'
            WHEN name IN ('SCHEDULED_DEPARTURE', 'TAXI_OUT', 'AIR_TIME', 'TAXI_IN') OR suffix(name, '_DELAY')
            THEN 'double' END AS kind
FROM (
    SELECT source, unnest(names) AS name, generate_subscripts(names, 1) AS position
    FROM (VALUES
        ('flights_csv', [
            'YEAR', 'MONTH', 'DAY', 'DAY_OF_WEEK', 'AIRLINE', 'FLIGHT_NUMBER', 'TAIL_NUMBER', 'ORIGIN_AIRPORT',
            'DESTINATION_AIRPORT', 'GATE', 'SCHEDULED_DEPARTURE', 'DEPARTURE_DELAY', 'TAXI_OUT', 'AIR_TIME',
            'DISTANCE', 'TAXI_IN', 'ARRIVAL_DELAY', 'DIVERTED', 'CANCELLED', 'CANCELLATION_REASON', 'REMARK',
            'AIR_SYSTEM_DELAY', 'SECURITY_DELAY', 'AIRLINE_DELAY', 'LATE_AIRCRAFT_DELAY', 'WEATHER_DELAY']),
        ('airports_csv', ['IATA_CODE', 'AIRPORT', 'CITY', 'STATE', 'COUNTRY', 'LATITUDE', 'LONGITUDE']),
        ('registry_csv', ['N-NUMBER', 'SERIAL', 'MFR', 'MODEL', 'TYPE-ENG', 'AC-WEIGHT', 'NO-SEATS', 'STATUS']),
        ('aircraft_db_csv', ['hexcode', 'registration', 'manufacturericao', 'manufacturername', 'model', 'notes',
            'built'])
    ) layouts(source, names)
)
