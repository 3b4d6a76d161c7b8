SELECT date_sk, year, monthname(flight_date) AS month_name, day, quarter(flight_date)::INT AS quarter,
       dayname(flight_date) AS day_name,
       (isodow(flight_date) >= 6)::INT AS is_weekend,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season
FROM (SELECT DISTINCT date_sk, flight_date, year, month, day, day_of_week FROM keyed_reports)
WHERE flight_date IS NOT NULL
