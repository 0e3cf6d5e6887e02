WITH merged AS ${upsert_fact_orders},
touched AS (
    SELECT date_id FROM merged WHERE change_type <> 'kept'
    UNION
    SELECT f.date_id FROM fact_orders f JOIN merged USING (order_id) WHERE change_type = 'updated'
)
SELECT date_id, count(*) AS total_orders, count(*) FILTER (is_on_time = 1) AS on_time_orders,
       avg(delivery_minutes) AS avg_delivery_min,
       EXISTS (FROM touched WHERE touched.date_id IS NOT DISTINCT FROM merged.date_id) AS refreshed
FROM merged
GROUP BY date_id
