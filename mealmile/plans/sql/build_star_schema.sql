WITH orders AS (
    SELECT *,
           min(src_seq) OVER (PARTITION BY restaurant_key) AS restaurant_seen,
           min(src_seq) OVER (PARTITION BY order_date) AS date_seen,
           min(src_seq) OVER (PARTITION BY city_type) AS location_seen,
           min(src_seq) OVER (PARTITION BY weather, traffic) AS condition_seen
    FROM ${keyed_cleaned_orders}
)
SELECT src_seq, order_id, courier_id,
       dense_rank() OVER (ORDER BY restaurant_seen) AS restaurant_id,
       dense_rank() OVER (ORDER BY date_seen) AS date_id,
       dense_rank() OVER (ORDER BY location_seen) AS location_id,
       dense_rank() OVER (ORDER BY condition_seen) AS condition_id,
       order_type, vehicle_type, multi_deliveries, is_festival, delivery_minutes, distance_km,
       is_on_time, order_hour, is_peak_hour, time_ordered, time_picked, delivery_lat, delivery_lng
FROM orders
