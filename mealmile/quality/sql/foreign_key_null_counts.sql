SELECT column_name, row_count - filled AS null_count, row_count, filled = row_count AS passed
FROM (SELECT count(*) AS row_count, count(COLUMNS('_id$')) FROM fact_orders)
UNPIVOT (filled FOR column_name IN (courier_id, restaurant_id, date_id, location_id, condition_id))
