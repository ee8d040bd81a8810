WITH moves AS (
    SELECT n.race_id, n.driver_id, n.lap, p.track_place AS was, n.track_place AS became
    FROM current_lap_times n JOIN current_lap_times p
      ON p.race_id = n.race_id AND p.driver_id = n.driver_id AND p.lap = n.lap - 1
    WHERE was IS NOT NULL AND became IS NOT NULL
), passes AS (
    SELECT race_id, unnest([a.driver_id, b.driver_id]) AS driver_id, unnest([true, false]) AS made
    FROM moves a JOIN moves b USING (race_id, lap)
    WHERE a.was > b.was AND a.became < b.became
)
SELECT race_id, driver_id, count(*) FILTER (made) AS passes_made,
       count(*) FILTER (NOT made) AS passes_suffered
FROM passes GROUP BY ALL
