SELECT table_name, layer,
       CASE WHEN held_back THEN 'skipped' WHEN failed_checks > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(held_back, NULL, row_count) AS row_count,
       if(held_back, NULL, failed_checks) AS failed_checks
FROM (
    SELECT *,
           table_name = 'fact_flights'
               AND bool_or(table_name IN ('dim_airport', 'dim_aircraft') AND failed_checks > 0) OVER () AS held_back
    FROM star_build_warn_only
)
