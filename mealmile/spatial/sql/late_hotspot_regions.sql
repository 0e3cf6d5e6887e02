WITH RECURSIVE hot AS (
    SELECT floor(delivery_lat * 50)::INT AS cell_lat, floor(delivery_lng * 50)::INT AS cell_lng,
           count(*) FILTER (is_on_time IS DISTINCT FROM 1) AS late_orders,
           row_number() OVER (ORDER BY cell_lat, cell_lng) AS cell
    FROM fact_orders
    WHERE delivery_lat IS NOT NULL AND delivery_lng IS NOT NULL
    GROUP BY cell_lat, cell_lng
    QUALIFY late_orders >= 3
        AND late_orders * sum(count(*)) OVER () > count(*) * sum(late_orders) OVER ()
), links AS (
    SELECT a.cell AS member, b.cell AS neighbour
    FROM hot a JOIN hot b ON b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
                         AND b.cell_lng BETWEEN a.cell_lng - 1 AND a.cell_lng + 1
), reached (origin, member) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (member)
)
SELECT me.cell_lat, me.cell_lng, me.late_orders, arg_min(other.cell_lat, other.cell) AS region_lat,
       arg_min(other.cell_lng, other.cell) AS region_lng, count(*) AS region_cells,
       sum(other.late_orders)::BIGINT AS region_late_orders
FROM hot me JOIN reached ON origin = me.cell JOIN hot other ON other.cell = member
GROUP BY ALL
