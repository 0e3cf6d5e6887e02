-- Each non-empty line other than a valid header, with its fields and why it is refused, if it is.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS line,
           if(line_no = min(line_no) OVER (PARTITION BY file_name),
              regexp_replace(line, '^\x{FEFF}', ''), line) AS content
    FROM (SELECT DISTINCT * FROM delivery_csv_lines)
), body AS (
    SELECT *,
           first_value(content) OVER file = concat_ws(',',
               'ID', 'Delivery_person_ID', 'Delivery_person_Age', 'Delivery_person_Ratings',
               'Restaurant_latitude', 'Restaurant_longitude', 'Delivery_location_latitude',
               'Delivery_location_longitude', 'Order_Date', 'Time_Orderd', 'Time_Order_picked',
               'Weatherconditions', 'Road_traffic_density', 'Vehicle_condition', 'Type_of_order',
               'Type_of_vehicle', 'multiple_deliveries', 'Festival', 'City', 'Time_taken(min)')
               AS header_ok,
           regexp_extract_all(content || ',', '"([^"]|"")*",|[^",][^,]*,|,') AS pieces
    FROM lines
    WHERE content <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1 OR NOT header_ok
), split AS (
    SELECT *,
           [nullif(if(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]), '')
            FOR piece IN pieces] AS fields,
           [field IS NOT NULL
            AND NOT (regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND coalesce(isfinite(try_cast(field AS DOUBLE)), false))
            FOR field IN fields] AS no_number
    FROM body
)
SELECT file_name, line_no, line_text, fields,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN array_to_string(pieces, '') <> content || ',' THEN 'bad_quoting'
            WHEN len(fields) <> 20 THEN 'wrong_field_count'
            WHEN no_number[5] THEN 'bad_restaurant_latitude'
            WHEN no_number[6] THEN 'bad_restaurant_longitude'
            WHEN no_number[7] THEN 'bad_delivery_location_latitude'
            WHEN no_number[8] THEN 'bad_delivery_location_longitude'
            WHEN NOT regexp_full_match(fields[14], ' *[+-]?\d+ *')
                 OR fields[14] IS NOT NULL AND try_cast(fields[14] AS INT) IS NULL
                THEN 'bad_vehicle_condition'
       END AS reason
FROM split
