WITH listed AS (SELECT DISTINCT file_name FROM csv_layouts)
SELECT 'bronze' AS layer, replace(file_name, '.csv', '') AS table_name,
       count(line_no) - count(reason) AS row_count
FROM listed LEFT JOIN csv_data_lines USING (file_name) GROUP BY ALL
UNION ALL
SELECT 'silver', replace(file_name, '.csv', ''), count(delivered_at)
FROM listed LEFT JOIN csv_silver_rows USING (file_name) GROUP BY ALL
UNION ALL
SELECT 'gold', mart, count(total)
FROM (VALUES ('most_awarded_drivers'), ('most_pole_position_drivers')) AS marts (mart)
LEFT JOIN csv_leaderboards USING (mart) GROUP BY ALL
