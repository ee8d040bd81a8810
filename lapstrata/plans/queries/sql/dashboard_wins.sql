SELECT driver_id, driver_ref, code, forename || ' ' || surname AS driver_name,
       count(*) AS total_wins, rank() OVER (ORDER BY count(*) DESC) AS standing
FROM current_drivers JOIN current_results USING (driver_id)
WHERE place_no = 1
GROUP BY driver_id, driver_ref, code, driver_name
