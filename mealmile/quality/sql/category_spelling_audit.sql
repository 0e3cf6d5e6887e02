-- Edit distance counts bytes here, so each pair is first respelled with one byte per character.
WITH known AS (
    SELECT 'city' AS column_name, city_type AS known FROM dim_location
    UNION SELECT 'road_traffic_density', traffic FROM dim_conditions
    UNION SELECT 'weatherconditions', weather FROM dim_conditions
), found AS (
    SELECT column_name, content AS found_value, count(*) AS row_count
    FROM ${repaired_cells} cells
    WHERE column_name IN ('city', 'road_traffic_density', 'weatherconditions')
      AND content IS NOT NULL
      AND NOT EXISTS (FROM known WHERE known.column_name = cells.column_name AND known = content)
    GROUP BY column_name, content
), pairs AS (
    SELECT column_name, found_value, known,
           translate(found_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a,
           translate(known, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b,
           regexp_replace(a || b, '[[:ascii:]]', '', 'g') AS wide
    FROM found JOIN known USING (column_name)
), closest AS (
    SELECT column_name, found_value, known AS suggestion,
           levenshtein(translate(a, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(b, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edits
    FROM pairs
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY column_name, found_value ORDER BY edits, known) = 1
)
SELECT * FROM found LEFT JOIN closest USING (column_name, found_value)
