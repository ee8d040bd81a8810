-- The rows of all ten feeds in one shape: their key as a list and their whole content as text.
SELECT *, list_count(row_key) = len(row_key) AS keyed
FROM (
    SELECT 'circuits', delivered_at, [circuit_id], t::VARCHAR FROM circuits t
    UNION ALL SELECT 'constructors', delivered_at, [constructor_id], t::VARCHAR FROM constructors t
    UNION ALL SELECT 'drivers', delivered_at, [driver_id], t::VARCHAR FROM drivers t
    UNION ALL SELECT 'statuses', delivered_at, [status_id], t::VARCHAR FROM statuses t
    UNION ALL SELECT 'races', delivered_at, [race_id], t::VARCHAR FROM races t
    UNION ALL SELECT 'results', delivered_at, [result_id], t::VARCHAR FROM results t
    UNION ALL SELECT 'sprint_results', delivered_at, [result_id], t::VARCHAR FROM sprint_results t
    UNION ALL SELECT 'qualifying', delivered_at, [qualify_id, race_id, driver_id, constructor_id],
                     t::VARCHAR FROM qualifying t
    UNION ALL SELECT 'lap_times', delivered_at, [race_id, driver_id, lap],
                     t::VARCHAR FROM lap_times t
    UNION ALL SELECT 'pit_stops', delivered_at, [race_id, driver_id, stop_no, lap],
                     t::VARCHAR FROM pit_stops t
) AS feeds (table_name, delivered_at, row_key, row_text)
