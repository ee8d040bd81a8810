SELECT v[1]::BIGINT AS circuit_id, v[2] AS circuit_ref, v[3] AS circuit_name, v[4] AS locality,
       v[5] AS country, v[6]::DOUBLE AS lat, v[7]::DOUBLE AS lng, v[8]::INT AS alt, v[9] AS url,
       delivered_at AS ingestion_timestamp
FROM csv_data_lines
WHERE file_name = 'circuits.csv' AND reason IS NULL
