SELECT 'weekly_sla' AS report, week_start::VARCHAR AS label, total_orders AS order_count,
       avg_delivery_min, sla_pct
FROM ${weekly_sla}
UNION ALL
SELECT 'bottleneck_factors', factor, order_count, avg_delivery_min, sla_pct
FROM ${bottleneck_factors}
UNION ALL
SELECT 'courier_ranking', performance_group || '|' || courier_id, total_orders, avg_delivery_min,
       on_time_pct
FROM ${courier_ranking}
UNION ALL
SELECT 'geo_hotspots', city_type || '|' || distance_bucket, order_count, avg_delivery_min, sla_pct
FROM ${geo_hotspots}
UNION ALL
SELECT 'restaurant_prep', restaurant_id::VARCHAR, total_orders, avg_total_delivery_min, sla_pct
FROM ${restaurant_prep}
UNION ALL
SELECT 'festival_impact', is_festival, order_count, avg_delivery_min, sla_pct
FROM ${festival_impact}
