-- Raw records without Unicode white space around their text.
SELECT src_seq, received_at, restaurant_latitude, restaurant_longitude,
       delivery_location_latitude, delivery_location_longitude, vehicle_condition,
       regexp_replace(
           COLUMNS(['id', 'delivery_person_id', 'delivery_person_age', 'delivery_person_ratings',
                    'order_date', 'time_orderd', 'time_order_picked', 'weatherconditions',
                    'road_traffic_density', 'type_of_order', 'type_of_vehicle',
                    'multiple_deliveries', 'festival', 'city', 'time_taken_min']),
           '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
FROM deliveries_raw
