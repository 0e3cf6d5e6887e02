SELECT week_start, location_id, courier_id, count(*) AS total_orders,
       round(avg(100 * hit), 1) AS on_time_pct, round(avg(delivery_minutes), 1) AS avg_delivery_min,
       rank() OVER (PARTITION BY week_start, location_id
                    ORDER BY on_time_pct DESC, avg_delivery_min NULLS LAST)::INT AS week_rank
FROM ${described_orders}
WHERE courier_id IS NOT NULL AND location_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY week_start, location_id, courier_id
HAVING total_orders >= 5
QUALIFY week_rank <= 10
