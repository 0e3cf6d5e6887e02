SELECT city_type,
       ['0-5 km (short)', '5-10 km (medium)', '10-20 km (long)', '20+ km (very long)'][band]
           AS distance_bucket,
       count(*) AS order_count, round(avg(delivery_minutes), 1) AS avg_delivery_min,
       round(avg(100 * hit), 1) AS sla_pct
FROM ${described_orders}
WHERE has_location
GROUP BY ALL
ORDER BY 1 NULLS LAST, 4 DESC NULLS LAST, 2
