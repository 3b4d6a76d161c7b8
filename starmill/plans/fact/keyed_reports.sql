-- Staged reports with their keys, their date if it is real, and how far the flight got.
SELECT *,
       TRY_CAST(year::BIGINT * 10000 + month::BIGINT * 100 + day AS INT) AS date_sk,
       scheduled_hour * 100 + scheduled_minute AS time_sk,
       date_sk || '_' || lpad(time_sk::VARCHAR, 4, '0') || '_' || airline_code || '_' || flight_number
           || '_' || origin_airport_code || '_' || dest_airport_code AS flight_business_key,
       CASE WHEN year BETWEEN 1 AND 9999 THEN TRY(make_date(year, month, day)) END AS flight_date,
       coalesce(is_cancelled, 0) = 0 AS departed,
       departed AND coalesce(is_diverted, 0) = 0 AS completed,
       completed AND arrival_delay IS NOT NULL AS has_arrived
FROM staged_reports
