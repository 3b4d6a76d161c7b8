-- DuckDB upper-cases letter by letter, so the sharp s is spelled out first.
SELECT regexp_replace(upper(replace(spelling, 'ß', 'SS')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS mfr_raw,
       count(*) FILTER (source = 'registry') AS registry_rows,
       count(*) FILTER (source = 'database') AS db_rows
FROM (
    SELECT 'registry' AS source, mfr AS spelling FROM raw_registry
    UNION ALL
    SELECT 'database', coalesce(manufacturername, manufacturericao) FROM raw_aircraft_db
)
WHERE spelling IS NOT NULL
GROUP BY mfr_raw
