SELECT * RENAME (delivered_at AS ingestion_timestamp)
FROM (FROM lap_times QUALIFY dense_rank() OVER (ORDER BY delivered_at) <= 3)
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY delivered_at DESC) = 1
