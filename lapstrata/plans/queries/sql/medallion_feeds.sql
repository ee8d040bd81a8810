WITH names AS (
    SELECT unnest(['circuits', 'constructors', 'drivers', 'statuses', 'races', 'results',
                   'sprint_results', 'qualifying', 'lap_times', 'pit_stops']) AS table_name
)
SELECT 'bronze' AS layer, table_name, count(delivered_at) AS row_count
FROM names LEFT JOIN delivered_rows USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'silver', table_name, count(DISTINCT row_key) FILTER (keyed) + count(*) FILTER (NOT keyed)
FROM names LEFT JOIN merged_rows USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'gold', 'most_awarded_drivers', count(DISTINCT driver_id)
FROM current_drivers JOIN current_results USING (driver_id) WHERE place_no = 1
UNION ALL
SELECT 'gold', 'most_pole_position_drivers', count(DISTINCT driver_id)
FROM current_drivers JOIN current_qualifying USING (driver_id) WHERE place_no = 1
