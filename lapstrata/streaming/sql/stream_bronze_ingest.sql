SELECT file_id, replace(file_name, '.csv', '') AS table_name, delivered_at AS ingestion_timestamp,
       width IS NOT NULL AS usable, count(line_no) - count(reason) AS rows_stored,
       count(reason) AS bad_lines
FROM source_files
LEFT JOIN csv_usable_files USING (file_id)
LEFT JOIN (SELECT file_id, line_no, reason FROM csv_data_lines) USING (file_id)
WHERE file_name IN (SELECT file_name FROM csv_layouts)
GROUP BY ALL
