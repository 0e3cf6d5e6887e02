WITH events AS (
    SELECT restaurant_id, unnest([started_at, started_at + to_seconds(prep_s)]) AS instant,
           unnest([1, -1]) AS change
    FROM ${described_orders}
    WHERE restaurant_id IS NOT NULL AND started_at IS NOT NULL AND prep_s > 0
)
SELECT DISTINCT ON (restaurant_id) restaurant_id,
       count(*) OVER (PARTITION BY restaurant_id) // 2 AS order_count,
       sum(change) OVER (PARTITION BY restaurant_id ORDER BY instant)::BIGINT AS peak_waiting,
       instant AS peak_at
FROM events
ORDER BY peak_waiting DESC, instant
