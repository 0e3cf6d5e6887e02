WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_cleaned)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (cell IS NULL OR column_type = 'DOUBLE' AND cell LIKE '%nan') AS null_count,
       count(*) AS row_count
FROM cells JOIN (DESCRIBE orders_cleaned) USING (column_name)
GROUP BY column_name
HAVING null_count > 0
