SELECT replace(file_name, '.csv', '') AS table_name, delivered_at AS ingestion_timestamp,
       count(DISTINCT file_id) AS files,
       count(DISTINCT file_id) FILTER (width IS NULL) AS refused_files,
       count(reason) AS bad_lines, count(line_no) - count(reason) AS rows_stored
FROM source_files
LEFT JOIN csv_usable_files USING (file_id)
LEFT JOIN (SELECT file_id, line_no, reason FROM csv_data_lines) USING (file_id)
WHERE file_name IN (SELECT file_name FROM csv_layouts)
GROUP BY ALL
