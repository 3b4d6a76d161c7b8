SELECT flight_business_key,
       count(*) AS reports,
       count(DISTINCT version) AS versions,
       count(DISTINCT delivered_on) AS deliveries,
       min(delivered_on) AS first_delivered,
       max(delivered_on) AS last_delivered
FROM (SELECT flight_business_key, delivered_on, row(*COLUMNS(* EXCLUDE (delivered_on))) AS version FROM keyed_reports)
WHERE flight_business_key IS NOT NULL
GROUP BY flight_business_key
HAVING count(*) > 1
