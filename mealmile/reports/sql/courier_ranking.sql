-- A courier is listed if fewer than ten others are strictly ahead of it.
WITH couriers AS (
    SELECT courier_id, courier_age, courier_rating, count(*) AS total_orders,
           round(avg(delivery_minutes), 1) AS avg_delivery_min,
           round(avg(100 * hit), 1) AS on_time_pct
    FROM ${described_orders} JOIN dim_courier USING (courier_id)
    GROUP BY ALL
    HAVING total_orders >= 20
), scored AS (
    SELECT *, 'TOP' AS performance_group, [-on_time_pct, coalesce(avg_delivery_min, 'inf')] AS score
    FROM couriers
    UNION ALL
    SELECT *, 'BOTTOM', [on_time_pct, coalesce(-avg_delivery_min, 'inf')] FROM couriers
)
SELECT * EXCLUDE (score)
FROM scored me
WHERE 10 > (SELECT count(*) FROM scored other
            WHERE other.performance_group = me.performance_group AND other.score < me.score)
ORDER BY 7, 6 DESC, 1
