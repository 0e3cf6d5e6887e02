-- Every source cell of the raw records as text, unchanged and stripped, with its column's type.
WITH columns AS (
    SELECT column_name, (row_number() OVER () - 2)::INT AS column_position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' ELSE 'int' END
               AS data_type
    FROM (DESCRIBE deliveries_raw)
), cells AS (
    SELECT *
    FROM (SELECT src_seq, COLUMNS(* EXCLUDE (src_seq, received_at))::VARCHAR FROM deliveries_raw)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_seq))))
)
SELECT *, regexp_replace(raw_value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS stripped
FROM columns LEFT JOIN cells USING (column_name)
WHERE column_position > 0
