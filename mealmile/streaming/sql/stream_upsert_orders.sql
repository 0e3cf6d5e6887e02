WITH winners AS ${winning_staged_orders}
SELECT order_id, courier_id, date_id, delivery_minutes, is_on_time, src_seq AS applied_seq
FROM winners
UNION ALL
SELECT order_id, courier_id, date_id, delivery_minutes, is_on_time, NULL
FROM fact_orders ANTI JOIN winners USING (order_id)
