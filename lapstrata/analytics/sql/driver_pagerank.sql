WITH RECURSIVE finishes AS (
    SELECT race_id, driver_id, min(place_order) AS place_order FROM current_results
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND place_order IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.driver_id AS loser, b.driver_id AS winner,
           count(*) / sum(count(*)) OVER (PARTITION BY a.driver_id) AS share
    FROM finishes a JOIN finishes b USING (race_id)
    WHERE b.place_order < a.place_order
    GROUP BY a.driver_id, b.driver_id
), nodes AS (
    SELECT driver_id, count(*) OVER () AS n, driver_id NOT IN (SELECT loser FROM links) AS unbeaten
    FROM finishes GROUP BY driver_id
), scores (iteration, driver_id, score) AS (
    SELECT 0, driver_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, driver_id, 0.15::DOUBLE / n + 0.85 * (
        coalesce(inflow, 0) + sum(CASE WHEN unbeaten THEN score ELSE 0 END) OVER () / n)
    FROM scores JOIN nodes USING (driver_id)
    LEFT JOIN (SELECT winner AS driver_id, sum(score * share) AS inflow
               FROM links JOIN scores ON scores.driver_id = loser GROUP BY winner) USING (driver_id)
    WHERE iteration < 20
)
SELECT driver_id, score FROM scores WHERE iteration = 20
