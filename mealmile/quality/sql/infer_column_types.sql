WITH counts AS (
    SELECT column_name, count(content) AS value_count,
           count(*) FILTER (regexp_full_match(content, '[+-]?\d+')
                            AND as_number BETWEEN -2147483648 AND 2147483647) AS integer_count,
           count(as_number) AS number_count, count(as_date) AS date_count,
           count(as_time) AS time_count
    FROM (DESCRIBE deliveries_raw) LEFT JOIN ${typed_cells} USING (column_name)
    WHERE column_type = 'VARCHAR'
    GROUP BY column_name
)
SELECT *,
       CASE WHEN value_count = 0 THEN 'string'
            WHEN integer_count >= 0.95 * value_count THEN 'int'
            WHEN number_count >= 0.95 * value_count THEN 'double'
            WHEN date_count >= 0.95 * value_count THEN 'date'
            WHEN time_count >= 0.95 * value_count THEN 'time'
            ELSE 'string'
       END AS inferred_type
FROM counts
