WITH names AS (
    SELECT unnest(['circuits', 'constructors', 'drivers', 'statuses', 'races', 'results',
                   'sprint_results', 'qualifying', 'lap_times', 'pit_stops']) AS table_name
), screened AS (
    SELECT *, delivered_at = max(delivered_at) OVER (PARTITION BY table_name) AS newest,
           keyed AND count(*) OVER (PARTITION BY table_name, delivered_at, row_key) > 1 AS clash
    FROM (SELECT *, count(*) AS copies FROM delivered_rows GROUP BY ALL)
), outcomes AS (
    SELECT *, CASE WHEN clash THEN 'quarantined'
                   WHEN keyed AND delivered_at > min(delivered_at) FILTER (NOT clash)
                        OVER (PARTITION BY table_name, row_key) THEN 'updated'
                   ELSE 'inserted' END AS outcome
    FROM screened
)
SELECT table_name, max(delivered_at) AS newest_stamp,
       coalesce(sum(copies), 0)::BIGINT AS bronze_rows,
       coalesce(sum(copies) FILTER (newest), 0)::BIGINT AS batch_rows,
       count(*) FILTER (newest AND outcome = 'inserted') AS inserted,
       count(*) FILTER (newest AND outcome = 'updated') AS updated,
       count(*) FILTER (newest AND outcome = 'quarantined') AS quarantined,
       count(*) FILTER (outcome = 'inserted') AS silver_rows
FROM names LEFT JOIN outcomes USING (table_name)
GROUP BY ALL
