WITH official AS (
    SELECT race_id, driver_id, sum(coalesce(laps, 0))::BIGINT AS result_laps,
           (sum(TRY_CAST(total_ms AS INT))
               FILTER (regexp_full_match(total_ms, ' *[0-9]+ *')))::BIGINT AS result_ms
    FROM current_results WHERE driver_id IS NOT NULL GROUP BY ALL
), timed AS (
    SELECT race_id, driver_id, count(*) AS lap_rows,
           (sum(lap_ms) FILTER (lap_ms > 0))::BIGINT AS timed_ms
    FROM current_lap_times GROUP BY ALL
)
SELECT race_id, driver_id,
       CASE WHEN result_laps IS NULL THEN 'no_result'
            WHEN result_laps > 0 AND lap_rows IS NULL THEN 'no_laps'
            WHEN result_laps <> coalesce(lap_rows, 0) THEN 'lap_count'
            WHEN result_ms <> timed_ms THEN 'total_time' END AS finding,
       result_laps, coalesce(lap_rows, 0) AS timed_laps, result_ms, timed_ms
FROM official FULL JOIN timed USING (race_id, driver_id)
WHERE finding IS NOT NULL
  AND race_id IN (SELECT race_id FROM official INTERSECT SELECT race_id FROM timed)
