-- Every raw record under the cleaned names and types, with the first drop rule that it fails.
WITH texts AS (
    SELECT src_seq,
           max(content) FILTER (column_name = 'id') AS order_id,
           max(content) FILTER (column_name = 'delivery_person_id') AS courier_id,
           max(as_number) FILTER (column_name = 'delivery_person_age') AS age,
           max(as_number) FILTER (column_name = 'delivery_person_ratings') AS rating,
           max(as_date) FILTER (column_name = 'order_date') AS order_date,
           max(content) FILTER (column_name = 'time_orderd') AS time_ordered,
           max(as_time) FILTER (column_name = 'time_orderd') AS order_time,
           max(content) FILTER (column_name = 'time_order_picked') AS time_picked,
           max(content) FILTER (column_name = 'weatherconditions') AS weather,
           max(content) FILTER (column_name = 'road_traffic_density') AS traffic,
           max(content) FILTER (column_name = 'type_of_order') AS order_type,
           max(content) FILTER (column_name = 'type_of_vehicle') AS vehicle_type,
           max(as_number) FILTER (column_name = 'multiple_deliveries') AS extra_orders,
           max(content) FILTER (column_name = 'festival') AS is_festival,
           max(if(content = 'Metropolitian', 'Metropolitan', content))
               FILTER (column_name = 'city') AS city_type,
           max(as_number) FILTER (column_name = 'time_taken_min') AS minutes
    FROM ${typed_cells}
    GROUP BY src_seq
)
SELECT texts.*, received_at, vehicle_condition,
       texts.order_date + order_time AS ordered_at,
       if(isfinite(restaurant_latitude), restaurant_latitude, NULL) AS restaurant_lat,
       if(isfinite(restaurant_longitude), restaurant_longitude, NULL) AS restaurant_lng,
       if(isfinite(delivery_location_latitude), delivery_location_latitude, NULL) AS delivery_lat,
       if(isfinite(delivery_location_longitude), delivery_location_longitude, NULL) AS delivery_lng,
       CASE WHEN time_ordered IS NULL THEN 'missing_order_time'
            WHEN city_type IS NULL THEN 'missing_city'
            WHEN restaurant_lat = 0 THEN 'zero_latitude'
            WHEN restaurant_lat < 6 OR restaurant_lat IS NULL THEN 'latitude_below_6'
       END AS drop_rule
FROM texts JOIN deliveries_raw USING (src_seq)
