SELECT column_name, raw_value, count(*) AS row_count
FROM deliveries_raw
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    weatherconditions, road_traffic_density, type_of_order, type_of_vehicle, festival, city))
GROUP BY column_name, raw_value
ORDER BY column_name, row_count DESC, raw_value NULLS FIRST
