SELECT * EXCLUDE (delivered_on, tail_number)
FROM (
    SELECT *, 1 AS run_no FROM fact_reports WHERE delivered_on < DATE '2024-04-01'
    UNION ALL SELECT *, 2 FROM fact_reports WHERE delivered_on < DATE '2024-08-01'
    UNION ALL SELECT *, 3 FROM fact_reports WHERE delivered_on >= DATE '2024-07-01'
)
QUALIFY flight_business_key IS NULL OR run_no = min(run_no) OVER (PARTITION BY flight_business_key)
