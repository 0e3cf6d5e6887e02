WITH RECURSIVE placed AS (
    SELECT restaurant_id, restaurant_lat AS lat, restaurant_lng AS lng
    FROM dim_restaurant
    WHERE abs(lat) <= 90 AND abs(lng) <= 180
), links AS (
    SELECT a.restaurant_id AS member, b.restaurant_id AS neighbour
    FROM placed a JOIN placed b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371 * asin(least(1, sqrt(
              sin(radians(b.lat - a.lat) / 2) ^ 2
              + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2)))
          <= 0.025
), reached (origin, member) AS (
    SELECT restaurant_id, restaurant_id FROM dim_restaurant
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (member)
)
SELECT origin AS restaurant_id, min(member) AS site_id, count(*) AS site_restaurants,
       coalesce(sum(orders), 0)::BIGINT AS site_orders
FROM reached
LEFT JOIN (SELECT restaurant_id AS member, count(*) AS orders FROM fact_orders GROUP BY ALL)
    USING (member)
GROUP BY origin
