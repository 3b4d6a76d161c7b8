SELECT flight_business_key, tail_number, sk AS aircraft_sk
FROM fact_reports
JOIN hash_keys ON code = tail_number
WHERE fact_reports.aircraft_sk = (SELECT sk FROM hash_keys WHERE code = 'UNKNOWN')
  AND tail_number IN (SELECT tail_number FROM delivered_registry)
