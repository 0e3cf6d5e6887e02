WITH orders AS (
    SELECT true AS is_stored, weather, traffic, city_type, vehicle_type, is_festival
    FROM ${described_orders}
    UNION ALL
    SELECT false, weather, traffic, city_type, vehicle_type, is_festival FROM orders_cleaned
), counts AS (
    SELECT factor, factor_value, count(*) FILTER (is_stored) AS stored_orders,
           count(*) FILTER (NOT is_stored) AS new_orders
    FROM orders
    UNPIVOT INCLUDE NULLS (factor_value FOR factor IN (
        weather, traffic, city_type, vehicle_type, is_festival))
    GROUP BY factor, factor_value
)
SELECT *,
       sum(abs(stored_orders / (SELECT nullif(count(*), 0) FROM fact_orders)
               - new_orders / (SELECT nullif(count(*), 0) FROM orders_cleaned)))
           OVER (PARTITION BY factor) / 2 AS factor_distance
FROM counts
