WITH cities AS (
    SELECT city_type, count(*) FILTER (is_festival = 'No') AS ordinary_orders,
           count(*) FILTER (is_festival = 'Yes') AS festival_orders,
           count(*) FILTER (is_festival = 'No' AND delivery_minutes <= 30) AS ordinary_hits,
           count(*) FILTER (is_festival = 'Yes' AND delivery_minutes <= 30) AS festival_hits,
           list(delivery_minutes ORDER BY delivery_minutes) FILTER (is_festival = 'Yes') AS times
    FROM ${described_orders}
    WHERE delivery_minutes IS NOT NULL AND has_location
    GROUP BY city_type
)
SELECT city_type, ordinary_orders, festival_orders,
       100 * ordinary_hits / ordinary_orders AS ordinary_sla_pct,
       100 * festival_hits / festival_orders AS festival_sla_pct,
       times[greatest((ordinary_hits * festival_orders + ordinary_orders - 1) // ordinary_orders, 1)]
           AS target_minutes
FROM cities
WHERE ordinary_orders > 0 AND festival_orders > 0
