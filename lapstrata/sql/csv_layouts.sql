-- The columns of each listed file name, in order. The first key_width of them are its key.
SELECT file_name, key_width, unnest(headers) AS header, unnest(types) AS cell_type,
       generate_subscripts(headers, 1) AS column_no
FROM (
    SELECT unnest(file_names) AS file_name, key_width,
           string_split(headers, ' ') AS headers, string_split(types, ' ') AS types
    FROM (VALUES
        (['circuits.csv'], 1,
         'circuitId circuitRef name location country lat lng alt url',
         'bigint string string string string double double int string'),
        (['drivers.csv'], 1,
         'driverId driverRef number code forename surname dob nationality url',
         'bigint string int string string string date string string'),
        (['results.csv', 'sprint_results.csv'], 1,
         'resultId raceId driverId constructorId number grid position positionText '
             || 'positionOrder points laps time milliseconds fastestLap fastestLapTime statusId',
         'bigint bigint bigint bigint int int int string int int int string int int string bigint'),
        (['qualifying.csv'], 4,
         'qualifyId raceId driverId constructorId number position q1 q2 q3',
         'bigint bigint bigint bigint int int string string string')
    ) AS layouts (file_names, key_width, headers, types)
)
