WITH cells AS (
    SELECT floor(delivery_lat * 100)::INT AS cell_lat, floor(delivery_lng * 100)::INT AS cell_lng,
           count(*) AS order_count, count(*) FILTER (is_on_time IS DISTINCT FROM 1) AS late_orders,
           avg(delivery_minutes) AS avg_delivery_min
    FROM fact_orders
    WHERE delivery_lat IS NOT NULL AND delivery_lng IS NOT NULL
    GROUP BY ALL
)
SELECT me.*, sum(near.order_count)::BIGINT AS area_orders,
       100 * sum(near.late_orders) / sum(near.order_count) AS area_late_pct
FROM cells me
JOIN cells near ON near.cell_lat BETWEEN me.cell_lat - 1 AND me.cell_lat + 1
               AND near.cell_lng BETWEEN me.cell_lng - 1 AND me.cell_lng + 1
GROUP BY ALL
