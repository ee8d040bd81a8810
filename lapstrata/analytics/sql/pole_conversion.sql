WITH on_pole AS (
    SELECT DISTINCT race_id, driver_id, 1 AS pole FROM current_qualifying WHERE place_no = 1
), won AS (
    SELECT DISTINCT race_id, driver_id, 1 AS win FROM current_results
    WHERE place_no = 1 AND race_id IS NOT NULL AND driver_id IS NOT NULL
)
SELECT driver_id, count(pole) AS poles, count(win) AS wins, count(pole + win) AS wins_from_pole,
       count(pole + win) / nullif(count(pole), 0) AS conversion_rate
FROM on_pole FULL JOIN won USING (race_id, driver_id)
GROUP BY ALL
