SELECT file_name, line_no, reason, line_text FROM ${judged_csv_lines} WHERE reason IS NOT NULL
