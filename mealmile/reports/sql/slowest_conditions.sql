SELECT weather, traffic, count(*) AS order_count, round(avg(delivery_minutes), 1) AS avg_delivery_min,
       round(avg(100 * hit), 1) AS on_time_pct
FROM ${described_orders}
WHERE has_conditions
GROUP BY ALL
ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST
LIMIT 10
