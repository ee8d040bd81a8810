WITH checks AS (
    SELECT table_name, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES ('results', 'race_id driver_id constructor_id status_id'),
                 ('sprint_results', 'race_id driver_id constructor_id status_id'),
                 ('qualifying', 'race_id driver_id constructor_id'),
                 ('lap_times', 'race_id driver_id'),
                 ('pit_stops', 'race_id driver_id'),
                 ('races', 'circuit_id')) AS listed (table_name, names)
), children AS (
    SELECT 'results' AS table_name, * FROM results
    UNION ALL BY NAME SELECT 'sprint_results' AS table_name, * FROM sprint_results
    UNION ALL BY NAME SELECT 'qualifying' AS table_name, * FROM qualifying
    UNION ALL BY NAME SELECT 'lap_times' AS table_name, * FROM lap_times
    UNION ALL BY NAME SELECT 'pit_stops' AS table_name, * FROM pit_stops
    UNION ALL BY NAME SELECT 'races' AS table_name, * FROM races
), used AS (
    SELECT table_name, column_name, delivered_at,
           CASE column_name WHEN 'race_id' THEN race_id WHEN 'driver_id' THEN driver_id
                            WHEN 'constructor_id' THEN constructor_id
                            WHEN 'status_id' THEN status_id ELSE circuit_id END AS id
    FROM checks LEFT JOIN children USING (table_name)
), parents (column_name, id, known_since) AS (
    SELECT 'race_id', race_id, min(delivered_at) FROM races GROUP BY ALL
    UNION SELECT 'driver_id', driver_id, min(delivered_at) FROM drivers GROUP BY ALL
    UNION SELECT 'constructor_id', constructor_id, min(delivered_at) FROM constructors GROUP BY ALL
    UNION SELECT 'status_id', status_id, min(delivered_at) FROM statuses GROUP BY ALL
    UNION SELECT 'circuit_id', circuit_id, min(delivered_at) FROM circuits GROUP BY ALL
)
SELECT table_name, column_name, count(delivered_at) AS checked_rows,
       count(delivered_at) - count(id) AS null_rows,
       count(id) FILTER (known_since IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (known_since IS NULL) AS orphan_ids,
       count(*) FILTER (known_since > delivered_at) AS early_rows
FROM used LEFT JOIN parents USING (column_name, id)
GROUP BY ALL
