SELECT row_number() OVER (ORDER BY src_seq) AS restaurant_id, restaurant_key,
       restaurant_lat, restaurant_lng
FROM (SELECT DISTINCT ON (restaurant_key) * FROM ${keyed_cleaned_orders} ORDER BY src_seq)
