SELECT left(mark, 10) AS tail_number,
       left(coalesce(mfr_clean, spelling), 30) AS manufacturer,
       left(upper(replace(trim(model, ' '), 'ß', 'SS')), 20) AS model,
       CASE WHEN built_on >= DATE '1900-01-01' THEN year(built_on)::INT END AS year_built
FROM (
    SELECT *,
           upper(replace(trim(coalesce(manufacturername, manufacturericao), ' '), 'ß', 'SS')) AS spelling,
           trim(built, ' ') AS written,
           TRY_CAST(CASE WHEN written SIMILAR TO '\d{4}-\d\d-\d\d' THEN written
                         WHEN written SIMILAR TO '\d{8}' THEN written[1:4] || '-' || written[5:6] || '-' || written[7:8]
                         WHEN written SIMILAR TO '\d\d/\d\d/\d{4}'
                             THEN written[7:10] || '-' || written[1:2] || '-' || written[4:5]
                         WHEN written SIMILAR TO '\d{4}' THEN written || '-01-01' END AS DATE) AS built_on
    FROM judged_database_entries
    WHERE outcome = 'kept'
)
LEFT JOIN mfr_aliases ON spelling = mfr_raw
