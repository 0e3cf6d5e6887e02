SELECT column_name, hidden_null_count, hidden_null_pct
FROM ${profile_raw_deliveries}
WHERE hidden_null_count > 0
