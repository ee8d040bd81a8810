WITH cells AS (
    SELECT 'drivers' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM drivers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'results', * FROM (SELECT COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'qualifying', * FROM (SELECT COLUMNS(* EXCLUDE (delivered_at))::VARCHAR FROM qualifying)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), profiled AS (
    SELECT 'drivers' AS table_name, column_name, column_type FROM (DESCRIBE drivers)
    UNION ALL SELECT 'results', column_name, column_type FROM (DESCRIBE results)
    UNION ALL SELECT 'qualifying', column_name, column_type FROM (DESCRIBE qualifying)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count,
       count(*) FILTER (cell = '\N') AS marker_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT cell) FILTER (cell NOT IN ('', '\N')) AS distinct_values,
       (max(length(cell)) FILTER (column_type = 'VARCHAR' AND cell NOT IN ('', '\N')))::INT
           AS max_length
FROM profiled LEFT JOIN cells USING (table_name, column_name)
WHERE column_name <> 'delivered_at'
GROUP BY ALL
