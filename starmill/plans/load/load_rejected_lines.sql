SELECT source, file_name, line_no, line, 'bad_shape' AS reason, NULL::VARCHAR AS column_name
FROM split_lines
WHERE fields IS NULL
UNION ALL
SELECT source, file_name, line_no, line, 'bad_number', lower(replace(arg_min(name, position), '-', '_'))
FROM split_lines
JOIN declared_fields USING (source)
WHERE fields[position] IS NOT NULL AND CASE kind
    WHEN 'int' THEN fields[position] NOT SIMILAR TO ' *[+-]?\d+ *' OR TRY_CAST(fields[position] AS INT) IS NULL
    WHEN 'double' THEN fields[position] NOT SIMILAR TO ' *[+-]?\d+(\.\d+)? *' END
GROUP BY source, file_name, line_no, line
