WITH counted AS (
    SELECT order_date, minutes
    FROM ${parsed_orders}
    WHERE drop_rule IS NULL AND order_id IS NOT NULL
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY order_id)
)
SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS total_orders,
       count(*) FILTER (minutes <= 30) AS on_time_orders, round(avg(minutes), 1) AS avg_delivery_min,
       round(100 * on_time_orders / total_orders, 1) AS sla_pct
FROM counted
GROUP BY 1
ORDER BY 1
