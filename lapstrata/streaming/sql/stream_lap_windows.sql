SELECT race_id, time_bucket(INTERVAL 5 MINUTE, crossed_at) AS window_start,
       count(DISTINCT (driver_id, lap)) AS laps, count(DISTINCT driver_id) AS drivers,
       min(lap_ms) FILTER (lap_ms > 0) AS best_ms
FROM lap_times
WHERE crossed_at IS NOT NULL
GROUP BY ALL
