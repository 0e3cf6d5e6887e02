SELECT restaurant_id, restaurant_lat, restaurant_lng, count(*) AS total_orders,
       round(sum(picked_s - ordered_s) / (60 * count(prep_s)), 1) + 0 AS avg_prep_min,
       round(avg(delivery_minutes), 1) AS avg_total_delivery_min, round(avg(100 * hit), 1) AS sla_pct
FROM ${described_orders} JOIN dim_restaurant USING (restaurant_id)
GROUP BY ALL
HAVING total_orders >= 30
ORDER BY 5 DESC NULLS LAST, 1
LIMIT 15
