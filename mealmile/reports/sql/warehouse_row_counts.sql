WITH counts AS (
    SELECT (SELECT count(*) FROM dim_courier) AS dim_courier,
           (SELECT count(*) FROM dim_restaurant) AS dim_restaurant,
           (SELECT count(*) FROM dim_date) AS dim_date,
           (SELECT count(*) FROM dim_location) AS dim_location,
           (SELECT count(*) FROM dim_conditions) AS dim_conditions,
           (SELECT count(*) FROM fact_orders) AS fact_orders
)
SELECT * FROM counts UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
