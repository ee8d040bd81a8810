-- Countback: of two ascending lists of places, the better is lower where they first differ. The
-- closing entry makes a list that runs out the worse one.
WITH totals AS (
    SELECT series_id, season, driver_id, sum(points)::BIGINT AS points,
           list_append(list(place_no::BIGINT ORDER BY place_no) FILTER (place_no >= 1),
                       9999999999) AS places
    FROM championship_scores WHERE driver_id IS NOT NULL GROUP BY ALL
)
SELECT series_id, season, driver_id, points, points - (
           SELECT max(points) FROM totals other
           WHERE other.series_id = own.series_id AND other.season = own.season
             AND other.driver_id <> own.driver_id
       ) AS margin
FROM totals own
QUALIFY rank() OVER (PARTITION BY series_id, season ORDER BY points DESC, places) = 1
