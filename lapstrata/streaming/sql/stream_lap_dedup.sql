SELECT DISTINCT * EXCLUDE (delivered_at) FROM lap_times
