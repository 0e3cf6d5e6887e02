WITH latest AS (
    SELECT DISTINCT ON (courier_id) courier_id, courier_age, vehicle_condition,
           try_cast(courier_rating::VARCHAR AS DECIMAL(3, 2)) AS courier_rating
    FROM orders_cleaned
    WHERE courier_id IS NOT NULL
    ORDER BY src_seq DESC
), merged AS (
    SELECT courier_id, coalesce(n.courier_age, o.courier_age) AS courier_age,
           coalesce(n.courier_rating, o.courier_rating) AS courier_rating,
           coalesce(n.vehicle_condition, o.vehicle_condition) AS vehicle_condition
    FROM dim_courier o FULL JOIN latest n USING (courier_id)
)
SELECT *, 'kept' AS change_type FROM (FROM merged INTERSECT FROM dim_courier)
UNION ALL
SELECT *, if(courier_id IN (SELECT courier_id FROM dim_courier), 'updated', 'inserted')
FROM (FROM merged EXCEPT FROM dim_courier)
