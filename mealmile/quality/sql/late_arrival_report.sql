WITH firsts AS (
    SELECT order_date, (received_at::DATE - order_date)::INT AS delay
    FROM ${parsed_orders}
    WHERE order_id IS NOT NULL
    QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_id)
)
SELECT order_date, count(*) AS order_count, count(*) FILTER (delay > 1) AS late_arrivals,
       max(delay) AS max_delay_days,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_to_99_pct
FROM firsts
WHERE order_date IS NOT NULL
GROUP BY order_date
