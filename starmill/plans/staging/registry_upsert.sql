WITH differing AS (
    (SELECT * FROM delivered_registry EXCEPT SELECT * FROM stg_registry)
    UNION ALL
    (SELECT * FROM stg_registry EXCEPT SELECT * FROM delivered_registry)
)
SELECT *, 'kept' AS change FROM stg_registry ANTI JOIN delivered_registry USING (tail_number)
UNION ALL
SELECT DISTINCT *,
       CASE WHEN tail_number NOT IN (SELECT tail_number FROM stg_registry) THEN 'inserted'
            WHEN tail_number IN (SELECT tail_number FROM differing) THEN 'updated'
            ELSE 'unchanged' END
FROM delivered_registry
