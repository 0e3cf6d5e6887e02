WITH records AS (
    SELECT src_seq, max(nullif(stripped, 'NaN')) FILTER (column_name = 'id') AS order_id,
           list(CASE WHEN data_type = 'string' THEN nullif(stripped, 'NaN')
                     WHEN raw_value NOT LIKE '%nan' THEN (raw_value::DOUBLE + 0)::VARCHAR
                END ORDER BY column_position) AS cells
    FROM ${raw_cells}
    GROUP BY src_seq
)
SELECT order_id, count(*) AS copies, count(DISTINCT cells) AS versions,
       min(src_seq) AS first_seq, max(src_seq) AS last_seq
FROM records
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING copies > 1
