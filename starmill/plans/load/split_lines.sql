-- The data lines of all sources. `fields` is null for a line of the wrong shape.
WITH data_lines AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM (
        SELECT 'flights_csv' AS source, * FROM flights_csv
        UNION ALL SELECT 'airports_csv', * FROM airports_csv
        UNION ALL SELECT 'registry_csv', * FROM registry_csv
        UNION ALL SELECT 'aircraft_db_csv', * FROM aircraft_db_csv
    )
    WHERE line_no <> 1 AND line <> ''
), unquoted AS (
    SELECT *, [CASE WHEN piece LIKE '"%' THEN replace(piece[2:-2], '""', '"') ELSE piece END
               FOR piece IN pieces] AS texts
    FROM data_lines
)
SELECT source, file_name, line_no, line,
       CASE WHEN array_to_string(pieces, ',') = line AND len(pieces) = width THEN [
           CASE WHEN word NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
                                  '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN word END
           FOR word IN texts
       ] END AS fields
FROM unquoted
JOIN (SELECT source, count(*) AS width FROM declared_fields GROUP BY source) USING (source)
