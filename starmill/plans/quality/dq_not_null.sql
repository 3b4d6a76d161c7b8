SELECT table_name, column_name,
       count(key_values.table_name) AS row_count,
       count(key_values.table_name) - count(value) AS null_rows
FROM key_columns
LEFT JOIN key_values USING (table_name, column_name)
GROUP BY ALL
