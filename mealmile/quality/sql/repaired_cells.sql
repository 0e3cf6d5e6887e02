-- Every text cell of the raw records without padding or prefix; missing ones are null.
SELECT src_seq, column_name,
       nullif(CASE column_name
                  WHEN 'weatherconditions' THEN replace(cell, 'conditions ', '')
                  WHEN 'time_taken_min' THEN replace(cell, '(min) ', '')
                  ELSE cell
              END, 'NaN') AS content
FROM ${stripped_records}
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    id, delivery_person_id, delivery_person_age, delivery_person_ratings, order_date, time_orderd,
    time_order_picked, weatherconditions, road_traffic_density, type_of_order, type_of_vehicle,
    multiple_deliveries, festival, city, time_taken_min))
