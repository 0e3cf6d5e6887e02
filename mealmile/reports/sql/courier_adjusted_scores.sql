WITH orders AS (
    SELECT courier_id, delivery_minutes, hit, avg(delivery_minutes) OVER peers AS peer_minutes,
           avg(hit) OVER peers AS peer_share
    FROM ${described_orders}
    WHERE courier_id IS NOT NULL AND delivery_minutes IS NOT NULL
    WINDOW peers AS (PARTITION BY location_id, condition_id, is_festival, band ORDER BY courier_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP)
)
SELECT courier_id, count(*) AS scored_orders, avg(delivery_minutes) AS actual_avg_min,
       avg(peer_minutes) AS expected_avg_min, sum(hit)::BIGINT AS on_time_orders,
       sum(peer_share) AS expected_on_time
FROM orders
WHERE peer_minutes IS NOT NULL
GROUP BY courier_id
HAVING scored_orders >= 20
