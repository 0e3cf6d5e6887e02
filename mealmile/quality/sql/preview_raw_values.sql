SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY src_seq)::INT AS sample_no,
       src_seq, raw_value
FROM ${raw_cells}
WHERE data_type = 'string' AND stripped <> 'NaN'
QUALIFY sample_no <= 10
