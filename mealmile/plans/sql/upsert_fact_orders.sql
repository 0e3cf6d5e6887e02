WITH winners AS ${winning_staged_orders}
SELECT *, 'kept' AS change_type FROM fact_orders ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * EXCLUDE (src_seq), if(order_id IN (SELECT order_id FROM fact_orders), 'updated', 'inserted')
FROM winners
