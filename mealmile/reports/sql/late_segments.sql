WITH segments AS (
    SELECT city_type, weather, traffic, vehicle_type, is_festival, multi_deliveries,
           count(*) AS order_count, count(*) FILTER (hit = 0) AS late_orders,
           6 - bit_count(grouping(city_type, weather, traffic, vehicle_type, is_festival,
                                  multi_deliveries)) AS fixed,
           max(order_count) OVER () AS all_orders, max(late_orders) OVER () AS all_late
    FROM ${described_orders}
    GROUP BY CUBE (city_type, weather, traffic, vehicle_type, is_festival, multi_deliveries)
)
SELECT * EXCLUDE (fixed, all_orders, all_late),
       late_orders / order_count / (all_late / all_orders) AS lift
FROM segments
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([city_type, weather, traffic, vehicle_type, is_festival,
                          multi_deliveries::VARCHAR])
  AND order_count >= 20 AND 200 * order_count >= all_orders AND late_orders > 0
  AND 2 * late_orders * all_orders >= 3 * all_late * order_count
