SELECT driver_id, forename || ' ' || surname AS driver_name, entries, wins, podiums, sprint_wins,
       poles, (coalesce(race_points, 0) + coalesce(sprint_points, 0))::BIGINT AS points,
       wins / nullif(entries, 0) AS win_rate
FROM current_drivers d,
LATERAL (SELECT count(*) AS entries, count(CASE WHEN place_no = 1 THEN 1 END) AS wins,
                count(CASE WHEN place_no IN (1, 2, 3) THEN 1 END) AS podiums,
                sum(points) AS race_points
         FROM current_results WHERE driver_id = d.driver_id),
LATERAL (SELECT count(CASE WHEN place_no = 1 THEN 1 END) AS sprint_wins,
                sum(points) AS sprint_points
         FROM current_sprint_results WHERE driver_id = d.driver_id),
LATERAL (SELECT count(*) AS poles
         FROM current_qualifying WHERE driver_id = d.driver_id AND place_no = 1)
