-- Every repaired cell read as a number, a date and a time of day; null where it is not one.
SELECT *,
       CASE WHEN regexp_full_match(content, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(content AS DOUBLE))
            THEN try_cast(content AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(content, '\d\d?-\d\d?-\d{4}') AND content NOT LIKE '%-0000'
            THEN try_strptime(content, '%d-%m-%Y')::DATE END AS as_date,
       CASE WHEN regexp_full_match(content, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            THEN try_strptime(content, '%H:%M:%S')::TIME END AS as_time
FROM ${repaired_cells}
