WITH trips AS (
    SELECT order_id, courier_id, multi_deliveries, started_at, ended_at
    FROM ${described_orders}
    WHERE courier_id IS NOT NULL AND started_at IS NOT NULL AND delivery_minutes >= 1
)
SELECT me.order_id, me.courier_id, me.multi_deliveries, count(*) - 1 AS overlapping_orders,
       overlapping_orders > coalesce(me.multi_deliveries, 0) AS under_declared
FROM trips me
JOIN trips other ON other.courier_id = me.courier_id
                AND other.started_at < me.ended_at AND other.ended_at > me.started_at
GROUP BY 1, 2, 3
