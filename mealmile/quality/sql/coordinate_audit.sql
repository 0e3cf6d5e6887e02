SELECT count(*) FILTER (restaurant_latitude = 0) AS zero_restaurant_lat,
       count(*) FILTER (delivery_location_latitude = 0) AS zero_delivery_lat,
       count(*) FILTER (restaurant_latitude < 0) AS negative_restaurant_lat,
       min(restaurant_latitude) FILTER (NOT isnan(restaurant_latitude)) AS min_lat,
       max(restaurant_latitude) FILTER (NOT isnan(restaurant_latitude)) AS max_lat,
       min(restaurant_longitude) FILTER (NOT isnan(restaurant_longitude)) AS min_lng,
       max(restaurant_longitude) FILTER (NOT isnan(restaurant_longitude)) AS max_lng
FROM deliveries_raw
