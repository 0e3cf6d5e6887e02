WITH kept AS (SELECT * FROM ${parsed_orders} WHERE drop_rule IS NULL)
SELECT 'courier_age' AS column_name, median(age) AS fill_number, NULL::VARCHAR AS fill_text,
       count(*) - count(age) AS missing_rows, count(*) AS kept_rows
FROM kept
UNION ALL SELECT 'courier_rating', median(rating), NULL, count(*) - count(rating), count(*) FROM kept
UNION ALL SELECT 'multi_deliveries', 0, NULL, count(*) - count(extra_orders), count(*) FROM kept
UNION ALL SELECT 'is_festival', NULL, 'No', count(*) - count(is_festival), count(*) FROM kept
UNION ALL
SELECT 'weather', NULL,
       (SELECT weather FROM kept GROUP BY weather ORDER BY count(weather) DESC, weather LIMIT 1),
       count(*) - count(weather), count(*)
FROM kept
UNION ALL
SELECT 'traffic', NULL,
       (SELECT traffic FROM kept GROUP BY traffic ORDER BY count(traffic) DESC, traffic LIMIT 1),
       count(*) - count(traffic), count(*)
FROM kept
