SELECT forename || ' ' || surname AS driver_name, count(*) AS total_pole_positions,
       rank() OVER (ORDER BY count(*) DESC) AS standing
FROM current_drivers JOIN current_qualifying USING (driver_id)
WHERE place_no = 1
GROUP BY driver_id, driver_name
