SELECT batch_id, count(DISTINCT src_seq) AS staged_rows,
       count(DISTINCT src_seq) FILTER (rule IN ('null_key', 'repeated_key')) AS key_faults,
       count(DISTINCT src_seq) FILTER (rule = 'unknown_key') AS reference_faults,
       count(DISTINCT src_seq) FILTER (rule = 'unfit_value') AS type_faults,
       count(rule) = 0 AS accepted, if(accepted, staged_rows, 0) AS loaded_rows
FROM staged_orders LEFT JOIN ${staged_batch_faults} USING (batch_id, src_seq)
GROUP BY batch_id
