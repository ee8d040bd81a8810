WITH finishes AS (
    SELECT race_id, constructor_id, driver_id, min(place_order) AS place_order
    FROM current_results WHERE place_order IS NOT NULL GROUP BY ALL
)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS duels,
       count(*) FILTER (a.place_order < b.place_order) AS a_ahead,
       count(*) FILTER (a.place_order > b.place_order) AS b_ahead
FROM finishes a JOIN finishes b USING (race_id, constructor_id)
WHERE a.driver_id < b.driver_id
GROUP BY ALL
