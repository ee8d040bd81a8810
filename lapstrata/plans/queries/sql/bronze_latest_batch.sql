SELECT * RENAME (delivered_at AS ingestion_timestamp)
FROM lap_times
WHERE delivered_at = (SELECT max(delivered_at) FROM lap_times)
