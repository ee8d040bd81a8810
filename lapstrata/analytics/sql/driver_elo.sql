WITH RECURSIVE finishes AS (
    SELECT season, dense_rank() OVER (ORDER BY season) AS season_no, race_id, driver_id,
           min(place_order) AS place_order
    FROM current_results JOIN current_races USING (race_id)
    WHERE season IS NOT NULL AND driver_id IS NOT NULL AND place_order IS NOT NULL
    GROUP BY season, race_id, driver_id
), meetings AS (
    SELECT a.season, a.season_no, a.driver_id, b.driver_id AS opponent,
           (1 + sign(b.place_order::BIGINT - a.place_order)) / 2 AS score
    FROM finishes a JOIN finishes b USING (race_id)
    WHERE a.driver_id <> b.driver_id
), ratings (season_no, driver_id, rating) AS (
    SELECT DISTINCT 0, driver_id, 1500::DOUBLE FROM finishes
    UNION ALL
    SELECT own.season_no + 1, own.driver_id, own.rating + 200 * coalesce(
        avg(score - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
    FROM ratings own
    LEFT JOIN meetings m ON m.driver_id = own.driver_id AND m.season_no = own.season_no + 1
    LEFT JOIN ratings other ON other.driver_id = m.opponent
    WHERE own.season_no < (SELECT max(season_no) FROM finishes)
    GROUP BY own.season_no, own.driver_id, own.rating
)
SELECT season, driver_id, count(*) AS duels, rating
FROM meetings JOIN ratings USING (season_no, driver_id)
GROUP BY ALL
