WITH orders AS (
    SELECT delivery_minutes, traffic, weather, city_type, is_peak_hour::VARCHAR AS is_peak_hour,
           vehicle_type, is_festival, multi_deliveries::VARCHAR AS multi_deliveries
    FROM ${described_orders}
    WHERE delivery_minutes IS NOT NULL
), levels AS (
    SELECT factor, avg(delivery_minutes) AS mean, count(*) * var_pop(delivery_minutes) AS squares
    FROM orders UNPIVOT INCLUDE NULLS (level FOR factor IN (COLUMNS(* EXCLUDE (delivery_minutes))))
    GROUP BY factor, level
)
SELECT column_name AS factor, count(mean) AS group_count,
       1 - sum(squares) / (SELECT nullif(count(*) * var_pop(delivery_minutes), 0) FROM orders)
           AS variance_share,
       min(mean) AS fastest_avg_min, max(mean) AS slowest_avg_min
FROM unnest(['traffic', 'weather', 'city_type', 'is_peak_hour', 'vehicle_type', 'is_festival',
             'multi_deliveries']) factors (column_name)
LEFT JOIN levels ON factor = column_name
GROUP BY column_name
