-- Each order's valid staged row with the highest src_seq, under the stored types.
SELECT * EXCLUDE (batch_id, unfit)
FROM ${converted_staged_orders} ANTI JOIN ${foreign_key_violations} USING (src_seq)
WHERE order_id IS NOT NULL AND len(unfit) = 0
QUALIFY src_seq = max(src_seq) OVER (PARTITION BY order_id)
