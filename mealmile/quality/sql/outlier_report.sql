WITH kept AS (SELECT minutes FROM ${parsed_orders} WHERE drop_rule IS NULL),
     cap AS (SELECT quantile_cont(minutes, 0.99) FROM kept)
SELECT count(minutes) AS timed_rows, (FROM cap) AS p99_minutes,
       count(*) FILTER (minutes > (FROM cap) * (1 + 1e-12)) AS rows_above,
       max(minutes) AS max_before, (FROM cap) AS max_after
FROM kept
