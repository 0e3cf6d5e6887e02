SELECT city_type, is_weekend, order_hour, count(*) AS order_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY city_type, is_weekend) AS demand_pct,
       rank() OVER (PARTITION BY city_type, is_weekend ORDER BY count(*) DESC)::INT AS demand_rank,
       order_hour IN (12, 13, 19, 20, 21) AS listed_peak, avg(100 * hit) AS sla_pct
FROM ${described_orders}
WHERE order_hour IS NOT NULL AND has_date AND has_location
GROUP BY city_type, is_weekend, order_hour
