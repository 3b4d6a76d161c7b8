SELECT column_name, parent_table, value, count(*) AS fact_rows
FROM key_values child
ANTI JOIN key_values parent ON parent.table_name = child.parent_table AND parent.value = child.value
WHERE parent_table IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
