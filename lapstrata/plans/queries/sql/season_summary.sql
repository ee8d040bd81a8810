SELECT series_id, season, count(DISTINCT race_id) AS races, count(DISTINCT circuit_id) AS circuits,
       min(race_date) AS first_race_date, max(race_date) AS last_race_date,
       count(DISTINCT driver_id) AS drivers, count(DISTINCT constructor_id) AS teams,
       count(DISTINCT driver_id) FILTER (place_no = 1) AS winners
FROM current_races LEFT JOIN current_results USING (race_id)
WHERE series_id IS NOT NULL AND season IS NOT NULL AND round_no IS NOT NULL
GROUP BY ALL
