SELECT mfr_raw, if(mfr_aliases.mfr_raw IS NULL, 'unlisted', 'no_label') AS gap, registry_rows + db_rows AS source_rows
FROM mfr_name_population
LEFT JOIN mfr_aliases USING (mfr_raw)
WHERE mfr_clean IS NULL
UNION ALL
SELECT mfr_raw, 'unused', 0 FROM mfr_aliases ANTI JOIN mfr_name_population USING (mfr_raw)
