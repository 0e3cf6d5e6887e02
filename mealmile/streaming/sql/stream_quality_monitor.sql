SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (drop_rule = 'missing_order_time') AS missing_order_time,
       count(*) FILTER (drop_rule = 'missing_city') AS missing_city,
       count(*) FILTER (drop_rule = 'zero_latitude') AS zero_latitude,
       count(*) FILTER (drop_rule = 'latitude_below_6') AS latitude_below_6,
       count(*) FILTER (drop_rule IS NULL) AS kept_rows,
       row_count >= 20 AND kept_rows < 0.8 * row_count AS degraded
FROM ${parsed_orders}
GROUP BY 1
