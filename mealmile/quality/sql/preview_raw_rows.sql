SELECT * FROM deliveries_raw ORDER BY src_seq LIMIT 3
