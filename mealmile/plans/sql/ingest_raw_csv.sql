SELECT file_name, line_no, fields[1] AS id, fields[2] AS delivery_person_id,
       fields[3] AS delivery_person_age, fields[4] AS delivery_person_ratings,
       fields[5]::DOUBLE AS restaurant_latitude, fields[6]::DOUBLE AS restaurant_longitude,
       fields[7]::DOUBLE AS delivery_location_latitude,
       fields[8]::DOUBLE AS delivery_location_longitude,
       fields[9] AS order_date, fields[10] AS time_orderd, fields[11] AS time_order_picked,
       fields[12] AS weatherconditions, fields[13] AS road_traffic_density,
       fields[14]::INT AS vehicle_condition, fields[15] AS type_of_order,
       fields[16] AS type_of_vehicle, fields[17] AS multiple_deliveries, fields[18] AS festival,
       fields[19] AS city, fields[20] AS time_taken_min
FROM ${judged_csv_lines}
WHERE reason IS NULL
