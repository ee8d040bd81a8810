SELECT * RENAME (delivered_at AS ingestion_timestamp),
       count(DISTINCT delivered_at) OVER () AS version
FROM results
WHERE delivered_at <= TIMESTAMP '2022-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at DESC) = 1
