SELECT restaurant_id, count(*) AS late_orders, row_number() OVER ranked AS late_rank,
       100 * sum(count(*)) OVER ranked / sum(count(*)) OVER () AS cumulative_pct,
       sum(count(*)) OVER ranked - count(*) < 0.8 * sum(count(*)) OVER () AS in_top_80
FROM fact_orders
WHERE restaurant_id IS NOT NULL AND is_on_time IS DISTINCT FROM 1
GROUP BY restaurant_id
WINDOW ranked AS (ORDER BY count(*) DESC, restaurant_id)
