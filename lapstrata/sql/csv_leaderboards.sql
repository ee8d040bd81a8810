-- Both leaderboards, built from the silver rows of the CSV files.
WITH first_places AS (
    SELECT 'most_awarded_drivers' AS mart, v[3] AS driver_id
    FROM csv_silver_rows WHERE file_name = 'results.csv' AND v[7] = '1'
    UNION ALL
    SELECT 'most_pole_position_drivers', v[3]
    FROM csv_silver_rows WHERE file_name = 'qualifying.csv' AND v[6] = '1'
)
SELECT mart, v[5] || ' ' || v[6] AS driver_name, count(*) AS total
FROM first_places JOIN csv_silver_rows ON file_name = 'drivers.csv' AND v[1] = driver_id
GROUP BY mart, driver_id, driver_name
