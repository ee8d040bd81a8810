-- The distinct delivered rows that an upsert applies: all but differing ones for one key and batch.
SELECT * FROM (SELECT DISTINCT * FROM delivered_rows)
QUALIFY NOT keyed OR count(*) OVER (PARTITION BY table_name, delivered_at, row_key) = 1
