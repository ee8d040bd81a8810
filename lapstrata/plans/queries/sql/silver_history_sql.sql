WITH applied AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY delivered_at) AS version,
           NOT keyed OR keyed AND delivered_at = min(delivered_at)
               OVER (PARTITION BY table_name, row_key) AS is_new
    FROM (SELECT DISTINCT table_name, delivered_at FROM delivered_rows)
    LEFT JOIN merged_rows USING (table_name, delivered_at)
), loaded AS (
    SELECT table_name, version, 'MERGE' AS operation, delivered_at AS ingestion_timestamp,
           (sum(count(*) FILTER (is_new)) OVER (PARTITION BY table_name ORDER BY version))::BIGINT
               AS row_count
    FROM applied GROUP BY table_name, version, delivered_at
    UNION ALL
    SELECT unnest(['circuits', 'constructors', 'drivers', 'statuses', 'races', 'results',
                   'sprint_results', 'qualifying', 'lap_times', 'pit_stops']),
           0, 'CREATE TABLE', NULL, 0
), restored AS (
    FROM loaded
    UNION ALL
    SELECT table_name, (SELECT count(*) FROM loaded WHERE table_name = 'circuits'), 'RESTORE', NULL,
           row_count
    FROM loaded WHERE table_name = 'circuits' AND version = 1
)
SELECT *, row_count - lag(row_count) OVER (PARTITION BY table_name ORDER BY version) AS growth
FROM restored
