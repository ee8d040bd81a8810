WITH restored AS (
    FROM (FROM results QUALIFY dense_rank() OVER (ORDER BY delivered_at) <= 4)
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at DESC) = 1
)
SELECT n.result_id, CASE WHEN r.result_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       CASE WHEN r.result_id IS NOT NULL THEN concat_ws(',',
           if(n.race_id IS DISTINCT FROM r.race_id, 'race_id', NULL),
           if(n.driver_id IS DISTINCT FROM r.driver_id, 'driver_id', NULL),
           if(n.constructor_id IS DISTINCT FROM r.constructor_id, 'constructor_id', NULL),
           if(n.car_number IS DISTINCT FROM r.car_number, 'car_number', NULL),
           if(n.grid IS DISTINCT FROM r.grid, 'grid', NULL),
           if(n.place IS DISTINCT FROM r.place, 'place', NULL),
           if(n.place_text IS DISTINCT FROM r.place_text, 'place_text', NULL),
           if(n.place_order IS DISTINCT FROM r.place_order, 'place_order', NULL),
           if(n.points IS DISTINCT FROM r.points, 'points', NULL),
           if(n.laps IS DISTINCT FROM r.laps, 'laps', NULL),
           if(n.time_text IS DISTINCT FROM r.time_text, 'time_text', NULL),
           if(n.total_ms IS DISTINCT FROM r.total_ms, 'total_ms', NULL),
           if(n.fastest_lap IS DISTINCT FROM r.fastest_lap, 'fastest_lap', NULL),
           if(n.fastest_lap_time IS DISTINCT FROM r.fastest_lap_time, 'fastest_lap_time', NULL),
           if(n.status_id IS DISTINCT FROM r.status_id, 'status_id', NULL)
       ) END AS changed_columns,
       n.place AS place_now, r.place AS place_restored
FROM current_results n LEFT JOIN restored r ON r.result_id = n.result_id
WHERE changed_columns IS DISTINCT FROM ''
