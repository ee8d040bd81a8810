WITH won AS (
    SELECT driver_id, season,
           nullif(nullif(lower(trim(nationality, ' ')), ''), '\n') AS nationality
    FROM current_results JOIN current_drivers USING (driver_id)
    LEFT JOIN current_races USING (race_id)
    WHERE place_no = 1
)
SELECT ['both', 'nationality', 'season', 'total'][grouping(nationality, season) + 1] AS grain,
       nationality, season, count(*) AS wins, count(DISTINCT driver_id) AS winners
FROM won
GROUP BY CUBE (nationality, season)
HAVING wins > 0
