WITH batches AS (
    SELECT delivered_at AS ingestion_timestamp, count(*) AS rows_offered FROM lap_times GROUP BY ALL
)
SELECT 1 AS attempt, *, rows_offered AS rows_inserted,
       (sum(rows_offered) OVER (ORDER BY ingestion_timestamp))::BIGINT AS table_rows
FROM batches
UNION ALL
SELECT 2, *, 0, (sum(rows_offered) OVER ())::BIGINT FROM batches
