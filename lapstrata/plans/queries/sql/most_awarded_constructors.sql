WITH finishes AS (
    SELECT *, bool_or(place_no = 2) OVER (PARTITION BY constructor_id, race_id) AS team_second
    FROM current_results
)
SELECT constructor_id, constructor_name, count(*) FILTER (place_no = 1) AS total_wins,
       count(*) FILTER (place_no IN (1, 2, 3)) AS podiums,
       count(DISTINCT race_id) FILTER (place_no = 1 AND team_second) AS one_twos,
       count(DISTINCT driver_id) FILTER (place_no = 1) AS winning_drivers
FROM current_constructors JOIN finishes USING (constructor_id)
GROUP BY ALL
HAVING total_wins > 0
