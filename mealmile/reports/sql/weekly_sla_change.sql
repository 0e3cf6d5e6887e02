WITH weeks AS (
    SELECT city_type, week_start, count(*) AS orders, sum(hit) AS hits, avg(100 * hit) AS sla_pct
    FROM ${described_orders}
    WHERE order_date IS NOT NULL AND has_location
    GROUP BY ALL
)
SELECT w.city_type, w.week_start, w.orders AS total_orders, w.sla_pct,
       p.sla_pct AS previous_sla_pct, w.sla_pct - p.sla_pct AS sla_change,
       100 * sum(w.hits) OVER so_far / sum(w.orders) OVER so_far AS cumulative_sla_pct
FROM weeks w
LEFT JOIN weeks p ON p.city_type IS NOT DISTINCT FROM w.city_type AND p.week_start = w.week_start - 7
WINDOW so_far AS (PARTITION BY w.city_type ORDER BY w.week_start)
