WITH labelled AS (
    SELECT delivery_minutes, hit, has_conditions, traffic AS "Traffic", weather AS "Weather",
           if(is_peak_hour, 'Yes', 'No') AS "Peak Hour", vehicle_type AS "Vehicle"
    FROM ${described_orders}
)
SELECT title || ': ' || level AS factor, count(*) AS order_count,
       round(avg(delivery_minutes), 1) AS avg_delivery_min, round(avg(100 * hit), 1) AS sla_pct
FROM labelled UNPIVOT INCLUDE NULLS (level FOR title IN ("Traffic", "Weather", "Peak Hour", "Vehicle"))
WHERE has_conditions OR title IN ('Peak Hour', 'Vehicle')
GROUP BY title, level
ORDER BY 3 DESC NULLS LAST, 1 NULLS FIRST
