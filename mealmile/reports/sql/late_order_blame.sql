WITH orders AS (
    SELECT order_id, hit, prep_s AS prep_seconds,
           60 * delivery_minutes::BIGINT - prep_s AS ride_seconds,
           prep_seconds - median(prep_seconds) OVER () AS prep_excess,
           ride_seconds - median(ride_seconds) OVER (PARTITION BY band) AS ride_excess
    FROM ${described_orders}
    WHERE ride_seconds IS NOT NULL
)
SELECT * EXCLUDE (hit),
       CASE WHEN prep_excess <= 0 AND ride_excess <= 0 THEN 'neither'
            WHEN prep_excess > ride_excess THEN 'restaurant'
            ELSE 'courier'
       END AS blame
FROM orders
WHERE hit = 0
