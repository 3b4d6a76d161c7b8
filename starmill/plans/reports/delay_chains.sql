SELECT tail_number, flight_date, min(leg_no) AS first_leg, count(*)::INT AS legs,
       sum(arrival_delay)::DECIMAL(20, 2) AS total_delay
FROM (
    SELECT *,
           sum(if(arrival_delay >= 15 AND inbound_delay >= 15 AND connected, 0, 1))
               OVER (PARTITION BY tail_number, flight_date ORDER BY leg_no) AS chain_no
    FROM aircraft_rotations
)
GROUP BY tail_number, flight_date, chain_no
HAVING count(*) >= 2
