WITH calendar AS (
    SELECT series_id, race_id,
           row_number() OVER (PARTITION BY series_id ORDER BY season, round_no, race_id) AS race_no
    FROM current_races
    WHERE series_id IS NOT NULL AND season IS NOT NULL AND round_no IS NOT NULL
), won AS (
    SELECT *, race_no - row_number() OVER (PARTITION BY series_id, driver_id ORDER BY race_no)
                  AS streak
    FROM calendar
    JOIN (SELECT DISTINCT race_id, driver_id FROM current_results WHERE place_no = 1)
    USING (race_id)
    WHERE driver_id IS NOT NULL
)
SELECT series_id, driver_id, arg_min(race_id, race_no) AS first_race_id,
       arg_max(race_id, race_no) AS last_race_id, count(*) AS races_won
FROM won
GROUP BY series_id, driver_id, streak
HAVING races_won >= 2
