WITH last_seen AS (
    SELECT table_name, row_key[1] AS key_value, max(delivered_at) AS last_delivered_at
    FROM delivered_rows WHERE table_name IN ('circuits', 'constructors', 'drivers') GROUP BY ALL
)
SELECT last_seen.*, count(*)::INT AS deliveries_missed
FROM last_seen
JOIN (SELECT DISTINCT table_name, delivered_at FROM delivered_rows) USING (table_name)
WHERE delivered_at > last_delivered_at
GROUP BY ALL
