SELECT v[1]::BIGINT AS driver_id, v[2] AS driver_ref, v[3]::INT AS car_number, v[4] AS code,
       v[5] AS forename, v[6] AS surname, v[7]::DATE AS dob, v[8] AS nationality, v[9] AS url,
       delivered_at AS ingestion_timestamp
FROM csv_silver_rows
WHERE file_name = 'drivers.csv'
