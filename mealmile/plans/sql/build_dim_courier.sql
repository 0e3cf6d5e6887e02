SELECT DISTINCT ON (courier_id) courier_id, courier_age, courier_rating, vehicle_condition
FROM orders_cleaned
ORDER BY src_seq
