WITH latest AS (
    SELECT * FROM ${converted_staged_orders}
    WHERE order_id IS NOT NULL
    QUALIFY src_seq = max(src_seq) OVER (PARTITION BY order_id)
), stored AS (
    SELECT * REPLACE (
        coalesce((TIME '00:00:00' + to_seconds(ordered_s))::VARCHAR, time_ordered) AS time_ordered,
        coalesce((TIME '00:00:00' + to_seconds(picked_s))::VARCHAR, time_picked) AS time_picked)
    FROM ${described_orders}
), new_cells AS (
    FROM (SELECT order_id, unfit, COLUMNS(* EXCLUDE (order_id, unfit))::VARCHAR FROM latest)
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id, unfit))))
), old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored)
    UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE (order_id))))
), columns AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE fact_orders)
), differences AS (
    SELECT order_id,
           string_agg(column_name, ',' ORDER BY place)
               FILTER (new_value IS DISTINCT FROM old_value OR column_name IN unfit) AS changed
    FROM new_cells JOIN old_cells USING (order_id, column_name) JOIN columns USING (column_name)
    GROUP BY order_id
)
SELECT order_id, src_seq,
       CASE WHEN differences.order_id IS NULL THEN 'new'
            WHEN changed IS NULL THEN 'same'
            ELSE 'changed'
       END AS diff_status,
       coalesce(changed, '') AS changed_columns
FROM latest LEFT JOIN differences USING (order_id)
