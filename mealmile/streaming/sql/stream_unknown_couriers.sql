SELECT courier_id, count(*) AS row_count, min(src_seq) AS first_seq,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM ${parsed_orders} ANTI JOIN dim_courier USING (courier_id)
WHERE courier_id IS NOT NULL
GROUP BY courier_id
