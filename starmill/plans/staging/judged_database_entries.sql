-- Every entry of the aircraft database with what staging does with it.
SELECT * EXCLUDE (rejection),
       coalesce(rejection, CASE row_number() OVER latest_first WHEN 1 THEN 'kept' ELSE 'superseded' END) AS outcome
FROM (
    SELECT *,
           upper(replace(registration, '-', '')) AS mark,
           CASE WHEN registration IS NULL THEN 'no_registration'
                WHEN upper(trim(registration, ' ')) NOT LIKE 'N%' THEN 'foreign'
                WHEN upper(trim(registration, ' ')) IN ('NSERV', 'NGND', 'NTWR') THEN 'placeholder'
                WHEN contains(registration, '+') THEN 'plus_sign' END AS rejection
    FROM raw_aircraft_db
)
WINDOW latest_first AS (
    PARTITION BY mark, rejection
    ORDER BY built DESC NULLS LAST, manufacturername NULLS LAST, manufacturericao NULLS LAST, model NULLS LAST
)
