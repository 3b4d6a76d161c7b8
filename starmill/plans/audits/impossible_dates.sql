SELECT year, month, day, if(list_count([year, month, day]) = 3, 'impossible', 'incomplete') AS problem,
       count(*) AS flights
FROM keyed_reports
WHERE flight_date IS NULL
GROUP BY ALL
