SELECT mfr_raw, known_name, registry_rows + db_rows AS source_rows
FROM (
    SELECT *,
           CASE known_name WHEN 'MCDONNELL DOUGLAS' THEN 'MCDONNELL|MDD'
                           WHEN 'BEECH' THEN 'BEECH|HAWKER'
                           ELSE known_name END AS keywords
    FROM mfr_known_rules
)
JOIN mfr_name_population USING (mfr_raw)
WHERE NOT regexp_matches(mfr_raw, '(^|[^\pL\pN_])(' || keywords || ')($|[^\pL\pN_])')
