WITH trips AS (
    SELECT courier_id, started_at, ended_at, hit,
           max(ended_at) OVER (PARTITION BY courier_id ORDER BY started_at, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM ${described_orders}
    WHERE courier_id IS NOT NULL AND started_at IS NOT NULL AND delivery_minutes >= 1
), numbered AS (
    SELECT *, count(*) FILTER (started_at > busy_until + INTERVAL 60 MINUTE)
                  OVER (PARTITION BY courier_id ORDER BY started_at) AS shift_no
    FROM trips
)
SELECT courier_id, min(started_at) AS shift_start, max(ended_at) AS shift_end,
       count(*) AS order_count, sum(hit)::BIGINT AS on_time_orders,
       sum(greatest(date_diff('second', greatest(started_at, busy_until), ended_at), 0))::BIGINT
           AS busy_seconds
FROM numbered
GROUP BY courier_id, shift_no
