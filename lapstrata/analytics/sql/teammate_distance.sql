WITH RECURSIVE entrants AS (
    SELECT driver_id, count(*) FILTER (place_no = 1) AS wins
    FROM current_results WHERE driver_id IS NOT NULL GROUP BY ALL
), reached (driver_id, hops, via_driver_id) USING KEY (driver_id) AS (
    (SELECT driver_id, 0, NULL::BIGINT FROM entrants ORDER BY wins DESC, driver_id LIMIT 1)
    UNION ALL
    SELECT teammate_id, min(hops) + 1, min(driver_id)
    FROM reached JOIN teammate_links USING (driver_id)
    WHERE teammate_id NOT IN (SELECT driver_id FROM recurring.reached)
    GROUP BY teammate_id
)
SELECT driver_id, hops, via_driver_id FROM entrants LEFT JOIN reached USING (driver_id)
