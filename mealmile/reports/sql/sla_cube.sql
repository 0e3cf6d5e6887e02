SELECT grouping(city_type, traffic, is_festival, is_peak_hour)::INT AS rolled_up,
       city_type, traffic, is_festival, is_peak_hour, count(*) AS order_count,
       sum(hit)::BIGINT AS on_time_orders, avg(delivery_minutes) AS avg_delivery_min
FROM ${described_orders}
GROUP BY CUBE (city_type, traffic, is_festival, is_peak_hour)
HAVING order_count > 0
