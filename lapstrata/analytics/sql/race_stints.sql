WITH numbered AS (
    SELECT *, 1 + (
        SELECT count(DISTINCT p.lap)::INT FROM pit_stops p
        WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap
    ) AS stint_no
    FROM current_lap_times l
)
SELECT race_id, driver_id, stint_no, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       min(lap_ms) FILTER (lap_ms > 0) AS best_ms, avg(lap_ms) FILTER (lap_ms > 0) AS mean_ms
FROM numbered GROUP BY ALL
