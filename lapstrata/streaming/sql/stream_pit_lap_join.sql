SELECT race_id, driver_id, stop_no, lap, duration_ms, lap_ms, track_place,
       CASE WHEN lap_ms > 0 THEN lap_ms - duration_ms END AS driving_ms
FROM settled_stops JOIN current_lap_times USING (race_id, driver_id, lap)
