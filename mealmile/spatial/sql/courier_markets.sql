WITH RECURSIVE orders AS (
    SELECT courier_id, restaurant_id, (is_on_time IS NOT DISTINCT FROM 1)::INT AS hit
    FROM fact_orders
    WHERE courier_id IS NOT NULL AND restaurant_id IS NOT NULL
), links (member, neighbour) AS (
    SELECT 'r' || restaurant_id, 'c' || courier_id FROM orders
    UNION
    SELECT 'c' || courier_id, 'r' || restaurant_id FROM orders
), reached (origin, member) AS (
    SELECT DISTINCT restaurant_id, 'r' || restaurant_id FROM orders
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (member)
), restaurants AS (
    SELECT member[2:]::BIGINT AS restaurant_id, min(origin) AS market_id
    FROM reached
    WHERE member LIKE 'r%'
    GROUP BY member
), markets AS (
    SELECT market_id, count(DISTINCT restaurant_id) AS market_restaurants,
           count(DISTINCT courier_id) AS market_couriers, count(*) AS market_orders,
           avg(100 * hit) AS market_sla_pct
    FROM orders JOIN restaurants USING (restaurant_id)
    GROUP BY market_id
)
SELECT * FROM restaurants JOIN markets USING (market_id)
