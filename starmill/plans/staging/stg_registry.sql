-- DuckDB upper-cases letter by letter, so the sharp s is spelled out first.
SELECT left(CASE WHEN mark LIKE 'N%' THEN mark ELSE 'N' || mark END, 10) AS tail_number,
       left(coalesce(mfr_clean, spelling), 30) AS manufacturer,
       left(upper(replace(trim(model, ' '), 'ß', 'SS')), 20) AS model,
       type_eng AS engine_type,
       nullif(no_seats, 0) AS seat_count,
       upper(trim(ac_weight, ' ')) AS weight_class
FROM (
    SELECT *, upper(trim(left(n_number, 30), ' ')) AS mark, upper(replace(trim(mfr, ' '), 'ß', 'SS')) AS spelling
    FROM raw_registry
    WHERE n_number IS NOT NULL
)
LEFT JOIN mfr_aliases ON spelling = mfr_raw
