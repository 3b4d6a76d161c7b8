SELECT aircraft_sk, tail_number, seat_count FROM dim_aircraft WHERE seat_count <= 0
