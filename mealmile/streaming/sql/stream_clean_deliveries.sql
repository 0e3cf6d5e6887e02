WITH frozen AS (
    SELECT median(courier_age) AS usual_age,
           median(courier_rating) FILTER (isfinite(courier_rating)) AS usual_rating,
           (SELECT weather FROM orders_cleaned GROUP BY 1 ORDER BY count(weather) DESC, 1 LIMIT 1)
               AS usual_weather,
           (SELECT traffic FROM orders_cleaned GROUP BY 1 ORDER BY count(traffic) DESC, 1 LIMIT 1)
               AS usual_traffic,
           max(delivery_minutes) FILTER (isfinite(delivery_minutes)) AS cap
    FROM orders_cleaned
)
SELECT kept.* REPLACE (
    try_cast(trunc(coalesce(courier_age, usual_age)) AS INT) AS courier_age,
    coalesce(courier_rating, usual_rating) AS courier_rating,
    coalesce(weather, usual_weather) AS weather, coalesce(traffic, usual_traffic) AS traffic,
    if(delivery_minutes > cap, cap, delivery_minutes) AS delivery_minutes)
FROM ${enriched_orders} kept, frozen
