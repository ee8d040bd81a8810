SELECT replace(file_name, '.csv', '') AS table_name, delivered_at AS ingestion_timestamp,
       bronze_rows, coalesce(silver_rows, 0) AS silver_rows
FROM (SELECT file_name, delivered_at, count(*) AS bronze_rows
      FROM csv_data_lines WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN (SELECT file_name, delivered_at, count(*) AS silver_rows FROM csv_silver_rows GROUP BY ALL)
USING (file_name, delivered_at)
