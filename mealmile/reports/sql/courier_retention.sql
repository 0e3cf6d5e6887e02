WITH orders AS (
    SELECT courier_id, week_start, min(week_start) OVER (PARTITION BY courier_id) AS cohort_week
    FROM ${described_orders}
    WHERE courier_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT courier_id) AS cohort_couriers FROM orders GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_since, cohort_couriers,
       count(DISTINCT courier_id) AS active_couriers,
       100 * active_couriers / cohort_couriers AS retention_pct
FROM orders JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
