-- Results and sprint results of championship races. Sprints have points but no place.
SELECT series_id, season, round_no, scores.*
FROM (
    SELECT race_id, driver_id, constructor_id, coalesce(points, 0) AS points, place_no
    FROM current_results
    UNION ALL
    SELECT race_id, driver_id, constructor_id, coalesce(points, 0), NULL
    FROM current_sprint_results
) AS scores JOIN current_races USING (race_id)
WHERE series_id IS NOT NULL AND season IS NOT NULL AND round_no IS NOT NULL
