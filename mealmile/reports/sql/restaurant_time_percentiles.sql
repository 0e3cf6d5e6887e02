SELECT restaurant_id, count(*) AS timed_orders, quantile_cont(delivery_minutes, 0.5) AS p50_minutes,
       quantile_cont(delivery_minutes, 0.9) AS p90_minutes,
       quantile_cont(delivery_minutes, 0.99) AS p99_minutes
FROM fact_orders
WHERE restaurant_id IS NOT NULL AND delivery_minutes IS NOT NULL
GROUP BY restaurant_id
