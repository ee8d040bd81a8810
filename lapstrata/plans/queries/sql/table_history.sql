WITH keys AS (
    SELECT dense_rank() OVER (ORDER BY delivered_at) AS version,
           delivered_at = min(delivered_at) OVER (PARTITION BY circuit_id) AS is_new
    FROM (SELECT DISTINCT circuit_id, delivered_at FROM circuits)
), loaded AS (
    SELECT version, 'MERGE' AS operation,
           (sum(count(*) FILTER (is_new)) OVER (ORDER BY version))::BIGINT AS row_count,
           count(*) FILTER (is_new) AS rows_inserted, count(*) FILTER (NOT is_new) AS rows_updated,
           NULL::BIGINT AS source_version
    FROM keys GROUP BY version
    UNION ALL
    SELECT 0, 'CREATE TABLE', 0, NULL, NULL, NULL
), back AS (
    FROM loaded
    UNION ALL
    SELECT (SELECT count(*) FROM loaded), 'RESTORE', row_count, NULL, NULL, version
    FROM loaded WHERE version = 1
)
FROM back
UNION ALL
SELECT (SELECT count(*) FROM back), 'RESTORE', row_count, NULL, NULL, version
FROM back WHERE version = 4
