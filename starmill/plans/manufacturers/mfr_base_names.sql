SELECT mfr_raw, trim(regexp_replace(unpunctuated, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' ') AS base_name
FROM (
    SELECT mfr_raw,
           -- Legal forms and other words that do not tell firms apart.
           [run FOR run IN regexp_extract_all(mfr_raw, '[\pL\pN_]+|[^\pL\pN_]+') IF run NOT IN (
               'INC', 'INCORPORATED', 'CORP', 'CORPORATION', 'CO', 'LLC', 'LTD', 'LIMITED', 'COMPANY', 'THE',
               'SA', 'SAS', 'GMBH', 'PLC', 'GROUP', 'INDUSTRIE', 'INDUSTRIES', 'DIVISION', 'DIV', 'PHILADELPHIA'
           )] AS telling_runs,
           regexp_replace(coalesce(array_to_string(telling_runs, ''), ''), '(LLC|INC|CORP)$', '') AS unsuffixed,
           regexp_replace(unsuffixed, '[^\pL\pN_\t-\r\x{85}\pZ]', '', 'g') AS unpunctuated
    FROM mfr_known_rules
    WHERE known_name IS NULL
)
