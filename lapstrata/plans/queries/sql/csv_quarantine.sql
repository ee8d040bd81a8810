SELECT file_id, line_no, file_name, reason, line AS raw_line
FROM csv_data_lines
WHERE reason IS NOT NULL
