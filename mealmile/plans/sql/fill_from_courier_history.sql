WITH orders AS (
    SELECT src_seq, courier_id, age, rating,
           if(courier_id IS NULL, NULL, last_value(age IGNORE NULLS) OVER earlier) AS last_age,
           if(courier_id IS NULL, NULL, last_value(rating IGNORE NULLS) OVER earlier) AS last_rating
    FROM ${parsed_orders}
    WINDOW earlier AS (PARTITION BY courier_id ORDER BY src_seq)
)
SELECT src_seq, courier_id, coalesce(age, last_age, median(age) OVER ()) AS courier_age,
       CASE WHEN age IS NOT NULL THEN 'own' WHEN last_age IS NOT NULL THEN 'courier'
            ELSE 'median' END AS age_source,
       coalesce(rating, last_rating, median(rating) OVER ()) AS courier_rating,
       CASE WHEN rating IS NOT NULL THEN 'own' WHEN last_rating IS NOT NULL THEN 'courier'
            ELSE 'median' END AS rating_source
FROM orders
