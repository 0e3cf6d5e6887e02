SELECT batch_id, src_seq, column_name, 'unknown_key' AS rule FROM ${foreign_key_violations}
UNION ALL
SELECT batch_id, src_seq, unnest(unfit), 'unfit_value' FROM ${converted_staged_orders}
UNION ALL
SELECT batch_id, src_seq, 'order_id', if(order_id IS NULL, 'null_key', 'repeated_key')
FROM staged_orders
QUALIFY order_id IS NULL OR count(*) OVER (PARTITION BY batch_id, order_id) > 1
