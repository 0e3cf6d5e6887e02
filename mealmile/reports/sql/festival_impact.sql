SELECT is_festival, count(*) AS order_count, round(avg(delivery_minutes), 1) AS avg_delivery_min,
       round(avg(distance_km), 1) AS avg_distance_km, round(avg(100 * hit), 1) AS sla_pct,
       round(avg_delivery_min - lag(avg_delivery_min) OVER in_order, 1)
           AS delivery_min_diff_vs_no_festival
FROM ${described_orders}
GROUP BY 1
WINDOW in_order AS (ORDER BY is_festival NULLS LAST)
ORDER BY 1 NULLS LAST
