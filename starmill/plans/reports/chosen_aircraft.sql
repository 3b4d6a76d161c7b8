-- One member for each tail number.
SELECT DISTINCT ON (tail_number) * FROM dim_aircraft ORDER BY ALL
