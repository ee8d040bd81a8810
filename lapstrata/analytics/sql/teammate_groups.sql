WITH RECURSIVE reached (driver_id, origin) AS (
    SELECT DISTINCT driver_id, driver_id FROM current_results WHERE driver_id IS NOT NULL
    UNION
    SELECT teammate_id, origin FROM reached JOIN teammate_links USING (driver_id)
    WHERE origin < teammate_id
)
SELECT driver_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY driver_id
