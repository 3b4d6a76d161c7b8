SELECT trunc(date_sk / 100)::INT AS year_month,
       bool_or(delivered_on >= DATE '2024-09-01') AS rebuilt,
       count(*) FILTER (delivered_on < DATE '2024-09-01') AS rows_before,
       count(*) AS rows_after,
       sum(arrival_delay)::DECIMAL(20, 2) AS arrival_minutes
FROM fact_reports
GROUP BY year_month
