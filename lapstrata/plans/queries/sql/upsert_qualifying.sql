SELECT * EXCLUDE (place_no) RENAME (delivered_at AS ingestion_timestamp) FROM current_qualifying
