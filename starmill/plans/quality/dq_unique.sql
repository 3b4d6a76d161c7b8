SELECT table_name, column_name, value, count(*) AS occurrences
FROM key_values
WHERE parent_table IS NULL AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
