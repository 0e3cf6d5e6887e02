SELECT row_number() OVER (ORDER BY min(src_seq)) AS condition_id, weather, traffic
FROM orders_cleaned
GROUP BY weather, traffic
