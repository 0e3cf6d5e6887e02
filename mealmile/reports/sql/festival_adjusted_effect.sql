WITH orders AS (
    SELECT location_id, is_festival, delivery_minutes,
           avg(delivery_minutes) FILTER (is_festival = 'No')
               OVER (PARTITION BY location_id, condition_id, is_peak_hour, band) AS expected
    FROM ${described_orders}
    WHERE delivery_minutes IS NOT NULL
)
SELECT location_id, count(*) AS festival_orders, count(expected) AS matched_orders,
       avg(delivery_minutes) FILTER (expected IS NOT NULL) AS festival_avg_min,
       avg(expected) AS expected_avg_min, festival_avg_min - expected_avg_min AS effect_min
FROM orders
WHERE is_festival = 'Yes'
GROUP BY location_id
