SELECT restaurant_id, count(*) AS total_orders,
       count(*) FILTER (picked_s < ordered_s) AS overnight_orders,
       round(sum(prep_s) / (60 * count(prep_s)), 1) AS avg_prep_min,
       round(sum(picked_s - ordered_s) / (60 * count(prep_s)), 1) + 0 AS avg_clock_diff_min
FROM ${described_orders} JOIN dim_restaurant USING (restaurant_id)
GROUP BY ALL
HAVING total_orders >= 30
ORDER BY 4 DESC NULLS LAST, 1
LIMIT 15
