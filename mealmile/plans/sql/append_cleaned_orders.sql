WITH taken AS (
    SELECT * FROM ${keyed_cleaned_orders} ANTI JOIN fact_orders USING (order_id)
    WHERE order_id IS NOT NULL
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_id)
), wanted (dimension, member, src_seq) AS (
    SELECT 'restaurant', [restaurant_key], src_seq FROM taken
    UNION ALL SELECT 'date', [order_date::VARCHAR], src_seq FROM taken
    UNION ALL SELECT 'location', [city_type], src_seq FROM taken
    UNION ALL SELECT 'condition', [weather, traffic], src_seq FROM taken
), stored (dimension, member, id) AS (
    SELECT 'restaurant', [restaurant_key], restaurant_id FROM dim_restaurant
    UNION ALL SELECT 'date', [order_date::VARCHAR], date_id FROM dim_date
    UNION ALL SELECT 'location', [city_type], location_id FROM dim_location
    UNION ALL SELECT 'condition', [weather, traffic], condition_id FROM dim_conditions
), matched AS (
    SELECT *, min(src_seq) OVER (PARTITION BY dimension, member) AS first_seq,
           (SELECT min(id) FROM stored s
            WHERE s.dimension = w.dimension AND s.member IS NOT DISTINCT FROM w.member) AS known_id,
           (SELECT coalesce(max(id), 0) FROM stored s WHERE s.dimension = w.dimension) AS highest_id
    FROM wanted w
), ids AS (
    SELECT dimension, src_seq,
           coalesce(known_id, highest_id + dense_rank() OVER (
               PARTITION BY dimension, known_id IS NULL ORDER BY first_seq)) AS id
    FROM matched
)
SELECT order_id, courier_id,
       max(id) FILTER (dimension = 'restaurant') AS restaurant_id,
       max(id) FILTER (dimension = 'date') AS date_id,
       max(id) FILTER (dimension = 'location') AS location_id,
       max(id) FILTER (dimension = 'condition') AS condition_id,
       courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM dim_courier)
           AS new_courier
FROM taken JOIN ids USING (src_seq)
GROUP BY order_id, courier_id
