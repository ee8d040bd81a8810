SELECT * RENAME (delivered_at AS ingestion_timestamp)
FROM sprint_results
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at) = 1
