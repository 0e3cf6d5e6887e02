SELECT column_name, content AS bad_value, count(*) AS row_count, min(src_seq) AS first_seq
FROM ${typed_cells}
WHERE content IS NOT NULL
  AND CASE WHEN column_name IN ('delivery_person_age', 'delivery_person_ratings',
                                'multiple_deliveries', 'time_taken_min') THEN as_number IS NULL
           WHEN column_name = 'order_date' THEN as_date IS NULL
           WHEN column_name IN ('time_orderd', 'time_order_picked') THEN as_time IS NULL
      END
GROUP BY column_name, content
