SELECT row_number() OVER (ORDER BY min(src_seq)) AS date_id, order_date,
       dayname(order_date) AS day_of_week, coalesce(isodow(order_date) > 5, false) AS is_weekend,
       monthname(order_date) AS "month", year(order_date)::INT AS "year"
FROM orders_cleaned
GROUP BY order_date
