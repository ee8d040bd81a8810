WITH gaps AS (
    SELECT *,
           crossed_at - lag(crossed_at) OVER (PARTITION BY race_id, driver_id ORDER BY crossed_at)
                  AS gap
    FROM (SELECT DISTINCT race_id, driver_id, crossed_at FROM lap_times)
    WHERE crossed_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
                  OVER (PARTITION BY race_id, driver_id ORDER BY crossed_at) AS session_no
    FROM gaps
)
SELECT race_id, driver_id, min(crossed_at) AS session_start, max(crossed_at) AS session_end,
       count(*) AS crossings
FROM numbered
GROUP BY race_id, driver_id, session_no
