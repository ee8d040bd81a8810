SELECT *, (rank() OVER (PARTITION BY race_id ORDER BY points DESC, wins DESC))::INT AS standing
FROM (
    SELECT r.race_id, constructor_id,
           sum(CASE WHEN s.race_id = r.race_id THEN points ELSE 0 END)::BIGINT AS race_points,
           sum(points)::BIGINT AS points, count(*) FILTER (place_no = 1) AS wins
    FROM current_races r JOIN championship_scores s USING (series_id, season)
    WHERE constructor_id IS NOT NULL
      AND (s.round_no < r.round_no OR s.round_no = r.round_no AND s.race_id <= r.race_id)
    GROUP BY ALL
)
