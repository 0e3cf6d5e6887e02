WITH losses AS (
    SELECT step_no, rule_name, count(src_seq) AS rows_dropped
    FROM (VALUES (1, 'missing_order_time'), (2, 'missing_city'), (3, 'zero_latitude'),
                 (4, 'latitude_below_6')) rules (step_no, rule_name)
    LEFT JOIN ${parsed_orders} ON drop_rule = rule_name
    GROUP BY step_no, rule_name
), remaining AS (
    SELECT *, ((SELECT count(*) FROM deliveries_raw)
               - sum(rows_dropped) OVER (ORDER BY step_no))::BIGINT AS rows_left
    FROM losses
)
SELECT step_no, rule_name, rows_left + rows_dropped AS rows_before, rows_dropped, rows_left
FROM remaining
ORDER BY step_no
