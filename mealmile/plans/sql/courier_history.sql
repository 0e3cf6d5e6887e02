WITH days AS (
    SELECT DISTINCT ON (courier_id, order_date) *,
           (courier_age, courier_rating, vehicle_condition) AS profile
    FROM orders_cleaned
    WHERE courier_id IS NOT NULL AND order_date IS NOT NULL
    ORDER BY src_seq DESC
), changes AS (
    SELECT * FROM days
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY courier_id ORDER BY order_date)
)
SELECT courier_id, row_number() OVER by_date::INT AS version_no, courier_age, courier_rating,
       vehicle_condition, order_date AS valid_from, lead(order_date) OVER by_date AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW by_date AS (PARTITION BY courier_id ORDER BY order_date)
