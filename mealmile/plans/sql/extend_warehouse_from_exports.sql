-- The first two names stand in for the stored tables, so the later statements read the new records.
WITH deliveries_raw AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS src_seq,
           NULL::TIMESTAMP AS received_at, * EXCLUDE (file_name, line_no)
    FROM ${ingest_raw_csv}
), orders_cleaned AS MATERIALIZED (
    FROM ${clean_deliveries}
), first_rows AS (
    FROM orders_cleaned QUALIFY src_seq = min(src_seq) OVER (PARTITION BY order_id)
), extended AS (
    SELECT order_date, location_id, restaurant_id, is_on_time, delivery_minutes, false AS is_added
    FROM fact_orders LEFT JOIN dim_date USING (date_id)
    UNION ALL
    SELECT order_date, location_id, restaurant_id, is_on_time, try_cast(delivery_minutes AS INT), true
    FROM ${append_cleaned_orders} AS added JOIN first_rows USING (order_id)
)
SELECT date_trunc('week', order_date)::DATE AS week_start, location_id, count(*) AS total_orders,
       count(*) FILTER (is_added) AS added_orders, count(DISTINCT restaurant_id) AS restaurants,
       count(*) FILTER (is_on_time = 1) AS on_time_orders, avg(delivery_minutes) AS avg_delivery_min
FROM extended
GROUP BY 1, 2
