SELECT delivered_at, race_id, driver_id, stop_no, lap, count(*) AS source_rows,
       count(DISTINCT (clock_time, duration_ms)) AS distinct_rows,
       delivered_at > min(delivered_at) OVER (PARTITION BY race_id, driver_id, stop_no, lap)
           AS matches_existing
FROM pit_stops
WHERE driver_id IS NOT NULL AND stop_no IS NOT NULL AND lap IS NOT NULL
GROUP BY delivered_at, race_id, driver_id, stop_no, lap
QUALIFY source_rows > 1
