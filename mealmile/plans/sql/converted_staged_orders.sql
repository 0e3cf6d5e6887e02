-- Staged rows under the stored types, with the names of the columns whose values did not fit.
WITH converted AS (
    SELECT *,
           try_cast(delivery_minutes AS INT) AS minutes,
           try_cast(distance_km::VARCHAR AS DECIMAL(6, 2)) AS km,
           try_cast(delivery_lat::VARCHAR AS DECIMAL(10, 6)) AS lat,
           try_cast(delivery_lng::VARCHAR AS DECIMAL(10, 6)) AS lng,
           CASE WHEN regexp_full_match(time_ordered, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN strftime(try_strptime(time_ordered, '%H:%M:%S'), '%H:%M:%S') END AS ordered,
           CASE WHEN regexp_full_match(time_picked, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
                THEN strftime(try_strptime(time_picked, '%H:%M:%S'), '%H:%M:%S') END AS picked
    FROM staged_orders
)
SELECT * EXCLUDE (minutes, km, lat, lng, ordered, picked)
         REPLACE (minutes AS delivery_minutes, km AS distance_km, lat AS delivery_lat,
                  lng AS delivery_lng, ordered AS time_ordered, picked AS time_picked),
       list_distinct([
           if(delivery_minutes IS NOT NULL AND minutes IS NULL, 'delivery_minutes', NULL),
           if(distance_km IS NOT NULL AND km IS NULL, 'distance_km', NULL),
           if(delivery_lat IS NOT NULL AND lat IS NULL, 'delivery_lat', NULL),
           if(delivery_lng IS NOT NULL AND lng IS NULL, 'delivery_lng', NULL),
           if(time_ordered IS NOT NULL AND ordered IS NULL, 'time_ordered', NULL),
           if(time_picked IS NOT NULL AND picked IS NULL, 'time_picked', NULL)]) AS unfit
FROM converted
