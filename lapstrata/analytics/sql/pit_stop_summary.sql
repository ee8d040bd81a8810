WITH teams AS (
    SELECT race_id, driver_id, constructor_id FROM current_results
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1
)
SELECT season, constructor_id, count(*) AS stops, min(duration_ms) AS fastest_ms,
       median(duration_ms::DOUBLE) AS median_ms
FROM settled_stops JOIN teams USING (race_id, driver_id) JOIN current_races USING (race_id)
WHERE duration_ms IS NOT NULL AND season IS NOT NULL AND constructor_id IS NOT NULL
GROUP BY ALL
