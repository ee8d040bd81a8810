SELECT * RENAME (delivered_at AS ingestion_timestamp)
FROM results
WHERE delivered_at IN (SELECT unnest([min(delivered_at), max(delivered_at)]) FROM results)
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at DESC) = 1
