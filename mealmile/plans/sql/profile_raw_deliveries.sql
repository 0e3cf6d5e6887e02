SELECT column_name, column_position, data_type, count(src_seq) AS row_count,
       count(src_seq) FILTER (raw_value IS NULL OR data_type = 'double' AND raw_value LIKE '%nan')
           AS null_count,
       count(*) FILTER (data_type = 'string' AND stripped = 'NaN') AS hidden_null_count,
       100 * hidden_null_count / nullif(row_count, 0) AS hidden_null_pct
FROM ${raw_cells}
GROUP BY column_name, column_position, data_type
