WITH stored AS (
    SELECT DISTINCT race_id, driver_id, lap, true AS held
    FROM lap_times WHERE delivered_at = (SELECT min(delivered_at) FROM lap_times)
)
SELECT race_id, driver_id, lap, track_place, lap_ms, crossed_at,
       delivered_at AS ingestion_timestamp,
       CASE WHEN held THEN 'update' ELSE 'insert' END AS merge_action,
       delivered_at < (SELECT max(delivered_at) FROM lap_times) AS rescued
FROM current_lap_times LEFT JOIN stored USING (race_id, driver_id, lap)
WHERE delivered_at > (SELECT min(delivered_at) FROM lap_times)
