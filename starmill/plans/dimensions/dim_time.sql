SELECT DISTINCT time_sk, scheduled_hour AS hour, scheduled_minute AS minute,
       CASE WHEN scheduled_hour BETWEEN 5 AND 11 THEN 'Morning'
            WHEN scheduled_hour BETWEEN 12 AND 16 THEN 'Afternoon'
            WHEN scheduled_hour BETWEEN 17 AND 20 THEN 'Evening'
            ELSE 'Night' END AS time_category
FROM keyed_reports
WHERE time_sk IS NOT NULL
