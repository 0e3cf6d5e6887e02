WITH records AS (
    SELECT courier_id, ordered_at, coalesce(minutes <= 30, false)::INT AS hit,
           row_number() OVER (PARTITION BY courier_id ORDER BY ordered_at DESC, src_seq DESC) <= 20
               AS is_recent
    FROM ${parsed_orders}
    WHERE courier_id IS NOT NULL AND ordered_at IS NOT NULL
)
SELECT courier_id, count(*) AS total_orders, max(ordered_at) AS last_order_at,
       count(*) FILTER (is_recent)::INT AS recent_orders,
       avg(100 * hit) FILTER (is_recent) AS recent_sla_pct
FROM records
GROUP BY courier_id
