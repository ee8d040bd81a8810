SELECT file_id, v[1]::BIGINT AS result_id, v[2]::BIGINT AS race_id, v[3]::BIGINT AS driver_id,
       v[4]::BIGINT AS constructor_id, v[5]::INT AS car_number, v[6]::INT AS grid,
       v[7]::INT AS place, v[8] AS place_text, v[9]::INT AS place_order, v[10]::INT AS points,
       v[11]::INT AS laps, v[12] AS time_text, v[13]::INT AS total_ms, v[14]::INT AS fastest_lap,
       v[15] AS fastest_lap_time, v[16]::BIGINT AS status_id
FROM csv_data_lines
WHERE file_name = 'sprint_results.csv' AND reason IS NULL
