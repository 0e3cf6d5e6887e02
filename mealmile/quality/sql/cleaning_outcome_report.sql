SELECT CASE WHEN drop_rule IS NOT NULL THEN 'dropped'
            WHEN age IS NULL OR rating IS NULL OR extra_orders IS NULL
                 OR weather IS NULL OR traffic IS NULL OR is_festival IS NULL THEN 'imputed'
            ELSE 'complete'
       END AS outcome,
       count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_pct,
       avg(minutes) AS avg_delivery_min, 100 * count(*) FILTER (minutes <= 30) / count(*) AS sla_pct
FROM ${parsed_orders}
GROUP BY outcome
