WITH loaded AS (
    SELECT order_date, is_on_time, try_cast(delivery_minutes AS INT) AS minutes
    FROM ${clean_deliveries}
    WHERE order_id IS NOT NULL
      AND regexp_full_match(time_ordered, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
      AND regexp_full_match(coalesce(time_picked, '0:0:0'), '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
      AND try_cast(coalesce(delivery_minutes, 0) AS INT) IS NOT NULL
      AND try_cast(coalesce(distance_km, 0) AS DECIMAL(6, 2)) IS NOT NULL
      AND try_cast(coalesce(delivery_lat, 0) AS DECIMAL(10, 6)) IS NOT NULL
      AND try_cast(coalesce(delivery_lng, 0) AS DECIMAL(10, 6)) IS NOT NULL
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_id)
)
SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS total_orders,
       count(*) FILTER (is_on_time = 1) AS on_time_orders, round(avg(minutes), 1) AS avg_delivery_min,
       round(100 * on_time_orders / total_orders, 1) AS sla_pct
FROM loaded
GROUP BY 1
ORDER BY 1
