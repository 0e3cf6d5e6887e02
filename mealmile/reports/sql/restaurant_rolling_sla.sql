SELECT DISTINCT restaurant_id, order_date,
       count(*) OVER (PARTITION BY restaurant_id, order_date) AS day_orders,
       count(*) OVER trailing_week AS orders_7d, avg(100 * hit) OVER trailing_week AS sla_pct_7d,
       avg(delivery_minutes) OVER trailing_week AS avg_delivery_min_7d
FROM ${described_orders}
WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
WINDOW trailing_week AS (PARTITION BY restaurant_id ORDER BY order_date
                         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
