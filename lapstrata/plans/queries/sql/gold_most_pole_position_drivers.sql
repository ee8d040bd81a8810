SELECT forename || ' ' || surname AS driver_name, count(*) AS total_pole_positions
FROM current_drivers JOIN current_qualifying USING (driver_id)
WHERE place_no = 1
GROUP BY driver_id, driver_name
