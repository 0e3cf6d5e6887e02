WITH orders AS (
    SELECT courier_id, courier_age, (courier_age, courier_rating, vehicle_condition) AS profile,
           first_value(profile) OVER (PARTITION BY courier_id ORDER BY src_seq) AS kept
    FROM orders_cleaned
    WHERE courier_id IS NOT NULL
)
SELECT courier_id, count(*) AS order_count, count(DISTINCT profile) AS profiles,
       min(courier_age) AS min_age, max(courier_age) AS max_age,
       count(*) FILTER (profile IS DISTINCT FROM kept) AS conflicting_rows
FROM orders
GROUP BY courier_id
HAVING profiles > 1
