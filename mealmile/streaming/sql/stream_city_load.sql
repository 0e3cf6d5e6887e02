WITH entries AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, ordered_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS period_start,
           city_type, minutes
    FROM ${parsed_orders}
    WHERE city_type IS NOT NULL AND received_at <= ordered_at + INTERVAL 24 HOUR
)
SELECT period_start, city_type, count(*) AS order_count,
       count(*) FILTER (minutes IS NULL OR minutes > 30) AS late_orders
FROM entries
GROUP BY ALL
