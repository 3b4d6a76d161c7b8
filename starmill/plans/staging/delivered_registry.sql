-- The archived register delivery, loaded and cleaned like the register itself.
SELECT left(CASE WHEN mark LIKE 'N%' THEN mark ELSE 'N' || mark END, 10) AS tail_number,
       left(coalesce(mfr_clean, spelling), 30) AS manufacturer,
       left(upper(replace(trim(fields[4], ' '), 'ß', 'SS')), 20) AS model,
       fields[5]::INT AS engine_type,
       nullif(fields[7]::INT, 0) AS seat_count,
       upper(trim(fields[6], ' ')) AS weight_class
FROM (
    SELECT fields,
           upper(trim(left(fields[1], 30), ' ')) AS mark,
           upper(replace(trim(fields[3], ' '), 'ß', 'SS')) AS spelling
    FROM accepted_lines
    WHERE source = 'registry_csv' AND fields[1] IS NOT NULL
)
LEFT JOIN mfr_aliases ON spelling = mfr_raw
