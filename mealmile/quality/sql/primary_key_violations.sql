WITH keys (table_name, key_value, is_staged) AS (
    SELECT 'fact_orders', order_id, true FROM staged_orders
    UNION ALL SELECT 'fact_orders', order_id, false FROM fact_orders
    UNION ALL SELECT 'dim_courier', courier_id, false FROM dim_courier
    UNION ALL SELECT 'dim_restaurant', restaurant_id::VARCHAR, false FROM dim_restaurant
    UNION ALL SELECT 'dim_date', date_id::VARCHAR, false FROM dim_date
    UNION ALL SELECT 'dim_location', location_id::VARCHAR, false FROM dim_location
    UNION ALL SELECT 'dim_conditions', condition_id::VARCHAR, false FROM dim_conditions
)
SELECT table_name, key_value, count(*) AS row_count, count(*) FILTER (is_staged) AS staged_rows
FROM keys
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
