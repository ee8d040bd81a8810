SELECT result_id, race_id, driver_id, season, round_no, race_name, race_date, circuit_name, country,
       forename || ' ' || surname AS driver_name, constructor_name, status_text,
       place_no AS place, points
FROM current_results
LEFT JOIN current_races USING (race_id)
LEFT JOIN current_circuits USING (circuit_id)
LEFT JOIN current_drivers USING (driver_id)
LEFT JOIN current_constructors USING (constructor_id)
LEFT JOIN current_statuses USING (status_id)
