WITH best AS (
    SELECT circuit_id, race_id, race_date, driver_id, lap, lap_ms
    FROM current_lap_times JOIN current_races USING (race_id)
    WHERE lap_ms > 0 AND circuit_id IS NOT NULL AND race_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY lap_ms, lap, driver_id) = 1
)
SELECT *, min(lap_ms) OVER (
              PARTITION BY circuit_id ORDER BY race_date, race_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
          ) - lap_ms AS improvement_ms
FROM best
QUALIFY improvement_ms IS NULL OR improvement_ms > 0
