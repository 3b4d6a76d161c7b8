SELECT aircraft_sk, tail_number, year_built FROM dim_aircraft WHERE year_built NOT BETWEEN 1900 AND 2024
