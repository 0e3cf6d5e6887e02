SELECT src_seq, 'courier_id' AS column_name, batch_id, order_id, courier_id AS key_value
FROM staged_orders ANTI JOIN dim_courier USING (courier_id) WHERE courier_id IS NOT NULL
UNION ALL
SELECT src_seq, 'restaurant_id', batch_id, order_id, restaurant_id::VARCHAR
FROM staged_orders ANTI JOIN dim_restaurant USING (restaurant_id) WHERE restaurant_id IS NOT NULL
UNION ALL
SELECT src_seq, 'date_id', batch_id, order_id, date_id::VARCHAR
FROM staged_orders ANTI JOIN dim_date USING (date_id) WHERE date_id IS NOT NULL
UNION ALL
SELECT src_seq, 'location_id', batch_id, order_id, location_id::VARCHAR
FROM staged_orders ANTI JOIN dim_location USING (location_id) WHERE location_id IS NOT NULL
UNION ALL
SELECT src_seq, 'condition_id', batch_id, order_id, condition_id::VARCHAR
FROM staged_orders ANTI JOIN dim_conditions USING (condition_id) WHERE condition_id IS NOT NULL
