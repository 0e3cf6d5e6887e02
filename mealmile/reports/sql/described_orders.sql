-- Every stored order with its date, place and conditions, its distance band and its clock times.
SELECT f.*, d.order_date, d.is_weekend, l.city_type, c.weather, c.traffic,
       d.date_id IS NOT NULL AS has_date, l.location_id IS NOT NULL AS has_location,
       c.condition_id IS NOT NULL AS has_conditions,
       (is_on_time IS NOT DISTINCT FROM 1)::INT AS hit,
       date_trunc('week', order_date)::DATE AS week_start,
       coalesce(1 + (distance_km >= 5)::INT + (distance_km >= 10)::INT + (distance_km >= 20)::INT, 4)
           AS band,
       CASE WHEN regexp_full_match(time_ordered, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN epoch(try_strptime(time_ordered, '%H:%M:%S')::TIME)::BIGINT END AS ordered_s,
       CASE WHEN regexp_full_match(time_picked, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN epoch(try_strptime(time_picked, '%H:%M:%S')::TIME)::BIGINT END AS picked_s,
       (picked_s - ordered_s + 86400) % 86400 AS prep_s,
       order_date + to_seconds(ordered_s) AS started_at,
       started_at + to_minutes(delivery_minutes) AS ended_at
FROM fact_orders f
LEFT JOIN dim_date d USING (date_id)
LEFT JOIN dim_location l USING (location_id)
LEFT JOIN dim_conditions c USING (condition_id)
