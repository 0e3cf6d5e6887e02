SELECT order_id, courier_id, courier_age, courier_rating, restaurant_key, order_date, is_weekend,
       city_type, weather, traffic, is_festival, delivery_minutes, is_on_time,
       ['0-5 km (short)', '5-10 km (medium)', '10-20 km (long)', '20+ km (very long)'][band]
           AS distance_bucket,
       prep_s::INT AS prep_seconds
FROM ${described_orders}
LEFT JOIN dim_courier USING (courier_id)
LEFT JOIN dim_restaurant USING (restaurant_id)
