WITH checked (table_name, key_value, is_faulty) AS (
    SELECT 'fact_orders', order_id,
           courier_id IS NOT NULL
               AND NOT EXISTS (FROM dim_courier d WHERE d.courier_id = f.courier_id)
           OR restaurant_id IS NOT NULL
               AND NOT EXISTS (FROM dim_restaurant d WHERE d.restaurant_id = f.restaurant_id)
           OR date_id IS NOT NULL AND NOT EXISTS (FROM dim_date d WHERE d.date_id = f.date_id)
           OR location_id IS NOT NULL
               AND NOT EXISTS (FROM dim_location d WHERE d.location_id = f.location_id)
           OR condition_id IS NOT NULL
               AND NOT EXISTS (FROM dim_conditions d WHERE d.condition_id = f.condition_id)
           OR NOT regexp_full_match(time_ordered, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
           OR NOT regexp_full_match(time_picked, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
    FROM fact_orders f
    UNION ALL SELECT 'dim_courier', courier_id, false FROM dim_courier
    UNION ALL SELECT 'dim_restaurant', restaurant_id::VARCHAR, false FROM dim_restaurant
    UNION ALL SELECT 'dim_date', date_id::VARCHAR, false FROM dim_date
    UNION ALL SELECT 'dim_location', location_id::VARCHAR, false FROM dim_location
    UNION ALL SELECT 'dim_conditions', condition_id::VARCHAR, false FROM dim_conditions
), violations AS (
    SELECT table_name FROM checked
    QUALIFY is_faulty OR key_value IS NULL OR count(*) OVER (PARTITION BY table_name, key_value) > 1
)
SELECT table_name, given.row_count AS staged_rows,
       (SELECT count(*) FROM violations v WHERE v.table_name = given.table_name) AS violating_rows,
       if(EXISTS (FROM violations), 0, given.row_count) AS row_count
FROM ${warehouse_row_counts} given
