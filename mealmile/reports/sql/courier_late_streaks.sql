WITH orders AS (
    SELECT courier_id, order_id, started_at, hit,
           row_number() OVER (PARTITION BY courier_id ORDER BY started_at, order_id) AS place,
           place - row_number() OVER (PARTITION BY courier_id, hit ORDER BY started_at, order_id)
               AS streak
    FROM ${described_orders}
    WHERE courier_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT courier_id, arg_min(order_id, place) AS first_order_id,
       arg_max(order_id, place) AS last_order_id, min(orders.started_at) AS started_at,
       max(orders.started_at) AS ended_at, count(*) AS late_orders
FROM orders
WHERE hit = 0
GROUP BY courier_id, streak
HAVING late_orders >= 3
