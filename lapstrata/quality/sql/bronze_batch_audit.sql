WITH keys AS (
    SELECT table_name, delivered_at, keyed, count(*) AS copies,
           count(DISTINCT row_text) AS variants,
           min(delivered_at) OVER (PARTITION BY table_name, row_key) AS first_seen
    FROM delivered_rows GROUP BY table_name, delivered_at, row_key, keyed
)
SELECT table_name, delivered_at, sum(copies)::BIGINT AS row_count,
       sum(copies - variants)::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (NOT keyed), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (keyed) AS distinct_keys,
       count(*) FILTER (keyed AND variants > 1) AS conflicting_keys,
       count(*) FILTER (keyed AND delivered_at = first_seen) AS new_keys
FROM keys GROUP BY ALL
