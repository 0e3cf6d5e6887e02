SELECT row_number() OVER (ORDER BY min(src_seq)) AS location_id, city_type
FROM orders_cleaned
GROUP BY city_type
