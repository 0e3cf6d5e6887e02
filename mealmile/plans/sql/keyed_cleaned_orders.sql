-- Cleaned orders with their restaurant key. Casting a double to an integer rounds half to even.
SELECT *,
       array_to_string([
           coalesce(regexp_replace((try_cast(degrees * 10000 AS BIGINT) * 0.0001)::VARCHAR,
                                   '(\.\d+?)0*$', '\1'), 'nan')
           FOR degrees IN [restaurant_lat, restaurant_lng]], '_') AS restaurant_key
FROM orders_cleaned
