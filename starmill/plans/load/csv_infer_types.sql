SELECT source, position, name AS column_name,
       CASE WHEN text_fields > 0 THEN 'string' WHEN null_fields > 0 OR fractions > 0 THEN 'double'
           ELSE 'bigint' END AS inferred_type,
       null_fields, text_fields
FROM (
    SELECT source, position, name,
           count(fields) - count(fields[position]) AS null_fields,
           count(*) FILTER (fields[position] NOT SIMILAR TO ' *[+-]?\d+(\.\d+)? *') AS text_fields,
           count(*) FILTER (contains(fields[position], '.')) AS fractions
    FROM declared_fields
    LEFT JOIN split_lines USING (source)
    GROUP BY ALL
)
