SELECT * RENAME (delivered_at AS ingestion_timestamp) FROM current_lap_times
