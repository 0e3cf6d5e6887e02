WITH orders AS (
    SELECT order_id, restaurant_id, delivery_lat, delivery_lng
    FROM fact_orders
    WHERE abs(delivery_lat) <= 90 AND abs(delivery_lng) <= 180
), closest AS (
    SELECT DISTINCT ON (order_id) order_id, r.restaurant_id AS nearest_restaurant_id,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(restaurant_lat - delivery_lat) / 2) ^ 2
               + cos(radians(delivery_lat)) * cos(radians(restaurant_lat))
                 * sin(radians(restaurant_lng - delivery_lng) / 2) ^ 2))) AS nearest_km
    FROM orders
    JOIN dim_restaurant r ON restaurant_lat BETWEEN delivery_lat - 0.05 AND delivery_lat + 0.05
    WHERE abs(restaurant_lat) <= 90 AND abs(restaurant_lng) <= 180 AND nearest_km < 5
    ORDER BY nearest_km, nearest_restaurant_id
)
SELECT order_id, nearest_restaurant_id, nearest_km,
       coalesce(nearest_restaurant_id = restaurant_id, false) AS served_by_nearest
FROM orders LEFT JOIN closest USING (order_id)
