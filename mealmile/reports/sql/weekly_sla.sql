SELECT week_start, count(*) AS total_orders, sum(hit)::BIGINT AS on_time_orders,
       round(avg(delivery_minutes), 1) AS avg_delivery_min, round(avg(100 * hit), 1) AS sla_pct
FROM ${described_orders}
WHERE has_date
GROUP BY ALL
ORDER BY 1 NULLS LAST
