-- Each fully keyed pit stop with the shortest positive duration of its latest delivery.
SELECT race_id, driver_id, stop_no, lap, min(duration_ms) FILTER (duration_ms > 0) AS duration_ms
FROM (
    FROM pit_stops
    WHERE driver_id IS NOT NULL AND stop_no IS NOT NULL AND lap IS NOT NULL
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY race_id, driver_id, stop_no, lap)
)
GROUP BY ALL
