WITH trace AS (
    SELECT race_id, driver_id, lap, (sum(lap_ms) OVER so_far)::BIGINT AS elapsed_ms
    FROM current_lap_times
    WHERE lap >= 1
    WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
    QUALIFY count(*) FILTER (lap_ms > 0) OVER so_far = lap
)
SELECT *, elapsed_ms - first(elapsed_ms) OVER field AS gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER field AS interval_ms
FROM trace
WINDOW field AS (PARTITION BY race_id, lap ORDER BY elapsed_ms, driver_id)
