-- Every two drivers who shared a team in a race, in both directions.
SELECT DISTINCT a.driver_id, b.driver_id AS teammate_id
FROM current_results a JOIN current_results b USING (race_id, constructor_id)
WHERE a.driver_id <> b.driver_id
