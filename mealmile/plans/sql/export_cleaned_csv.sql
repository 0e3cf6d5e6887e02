SELECT row_number() OVER (ORDER BY src_seq) AS row_no,
       * EXCLUDE (src_seq) REPLACE (
           nullif(order_id, '') AS order_id, nullif(courier_id, '') AS courier_id,
           nullif(time_ordered, '') AS time_ordered, nullif(time_picked, '') AS time_picked,
           nullif(weather, '') AS weather, nullif(traffic, '') AS traffic,
           nullif(order_type, '') AS order_type, nullif(vehicle_type, '') AS vehicle_type,
           nullif(is_festival, '') AS is_festival, nullif(city_type, '') AS city_type)
FROM orders_cleaned
