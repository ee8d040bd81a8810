WITH distinct_rows AS (
    SELECT DISTINCT *, list_count([race_id, driver_id, stop_no, lap]) < 4 AS keyless FROM pit_stops
), accepted AS (
    SELECT * FROM distinct_rows
    QUALIFY keyless
         OR count(*) OVER (PARTITION BY delivered_at, race_id, driver_id, stop_no, lap) = 1
)
SELECT * EXCLUDE (keyless) RENAME (delivered_at AS ingestion_timestamp)
FROM accepted
QUALIFY keyless
     OR delivered_at = max(delivered_at) OVER (PARTITION BY race_id, driver_id, stop_no, lap)
