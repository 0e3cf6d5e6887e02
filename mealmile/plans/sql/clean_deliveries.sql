WITH kept AS ${enriched_orders}
SELECT * REPLACE (
    try_cast(trunc(coalesce(courier_age, median(courier_age) OVER ())) AS INT) AS courier_age,
    coalesce(courier_rating, median(courier_rating) OVER ()) AS courier_rating,
    coalesce(weather, (SELECT weather FROM kept GROUP BY 1 ORDER BY count(weather) DESC, 1 LIMIT 1))
        AS weather,
    coalesce(traffic, (SELECT traffic FROM kept GROUP BY 1 ORDER BY count(traffic) DESC, 1 LIMIT 1))
        AS traffic,
    CASE WHEN delivery_minutes IS NOT NULL
         THEN least(delivery_minutes, quantile_cont(delivery_minutes, 0.99) OVER ())
    END AS delivery_minutes)
FROM kept
