SELECT circuit_id,
       (row_number() OVER (PARTITION BY circuit_id ORDER BY count(*) DESC, driver_id))::INT
           AS standing,
       circuit_name, driver_id, count(*) AS wins, max(race_date) AS last_win
FROM current_results JOIN current_races USING (race_id) JOIN current_circuits USING (circuit_id)
WHERE place_no = 1 AND driver_id IS NOT NULL
GROUP BY circuit_id, circuit_name, driver_id
QUALIFY standing <= 3
