WITH first_rows AS (
    FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY delivered_at) = 1
), deliveries AS (
    SELECT DISTINCT delivered_at AS stamp FROM lap_times
), lateness AS (
    SELECT *, CASE WHEN crossed_at IS NOT NULL THEN (
        SELECT count(*)::INT FROM deliveries WHERE stamp >= crossed_at AND stamp < delivered_at
    ) END AS deliveries_late
    FROM first_rows
)
SELECT delivered_at, deliveries_late, count(*) AS laps, count(DISTINCT race_id) AS races,
       min(crossed_at) AS oldest_crossed_at
FROM lateness GROUP BY ALL
