-- Kept orders with their derived columns, before any statistic is filled in or capped.
SELECT src_seq, order_id, courier_id, age AS courier_age, rating AS courier_rating,
       restaurant_lat, restaurant_lng, delivery_lat, delivery_lng, order_date, time_ordered,
       time_picked, weather, traffic, vehicle_condition, order_type, vehicle_type,
       try_cast(trunc(coalesce(extra_orders, 0)) AS INT) AS multi_deliveries,
       coalesce(is_festival, 'No') AS is_festival, city_type, minutes AS delivery_minutes,
       round(2 * 6371 * asin(sqrt(
           sin(radians(delivery_lat - restaurant_lat) / 2) ^ 2
           + cos(radians(restaurant_lat)) * cos(radians(delivery_lat))
             * sin(radians(delivery_lng - restaurant_lng) / 2) ^ 2)), 2) AS distance_km,
       hour(order_time)::INT AS order_hour, dayname(order_date) AS day_of_week,
       coalesce(isodow(order_date) > 5, false) AS is_weekend,
       coalesce(order_hour IN (12, 13, 19, 20, 21), false) AS is_peak_hour,
       coalesce(minutes <= 30, false)::INT AS is_on_time
FROM ${parsed_orders}
WHERE drop_rule IS NULL
