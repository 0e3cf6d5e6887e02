WITH segments AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, weather, traffic, is_festival,
           count(*) AS orders, count(*) FILTER (is_on_time = 1) AS on_time
    FROM fact_orders JOIN dim_date USING (date_id) LEFT JOIN dim_conditions USING (condition_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
), weeks AS (
    SELECT week_start, sum(orders) AS orders, 100.0 * sum(on_time) / sum(orders) AS level
    FROM segments GROUP BY ALL
), earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start) FROM segments
), paired AS (
    SELECT coalesce(a.week_start, b.week_start) AS week_start,
           coalesce(a.weather, b.weather) AS weather, coalesce(a.traffic, b.traffic) AS traffic,
           coalesce(a.is_festival, b.is_festival) AS is_festival,
           coalesce(a.orders, 0) AS order_count, coalesce(b.orders, 0) AS previous_orders,
           100.0 * coalesce(a.on_time / a.orders, b.on_time / b.orders) AS level_now,
           100.0 * coalesce(b.on_time / b.orders, a.on_time / a.orders) AS level_before
    FROM segments a FULL JOIN earlier b
      ON a.week_start = b.week_start AND a.weather IS NOT DISTINCT FROM b.weather
     AND a.traffic IS NOT DISTINCT FROM b.traffic AND a.is_festival IS NOT DISTINCT FROM b.is_festival
)
SELECT p.week_start, weather, traffic, is_festival, order_count, previous_orders,
       (order_count / w.orders - previous_orders / v.orders)
           * (level_now + level_before - w.level - v.level) / 2 AS mix_points,
       (level_now - level_before)
           * (order_count / w.orders + previous_orders / v.orders) / 2 AS performance_points
FROM paired p JOIN weeks w ON w.week_start = p.week_start JOIN weeks v ON v.week_start = p.week_start - 7
