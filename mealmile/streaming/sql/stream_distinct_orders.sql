SELECT order_id, src_seq, received_at, courier_id, minutes AS delivery_minutes,
       count(*) OVER (PARTITION BY order_id) AS copies
FROM ${parsed_orders}
WHERE order_id IS NOT NULL
QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_id)
