WITH good AS (
    SELECT delivered_at FROM (SELECT DISTINCT delivered_at FROM delivered_rows)
    QUALIFY row_number() OVER (ORDER BY delivered_at DESC) <> 3
), silver AS (
    SELECT * FROM merged_rows JOIN good USING (delivered_at)
    QUALIFY NOT keyed OR delivered_at = max(delivered_at) OVER (PARTITION BY table_name, row_key)
), good_drivers AS (
    SELECT driver_id, forename || ' ' || surname AS driver_name
    FROM drivers JOIN good USING (delivered_at)
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY delivered_at DESC) = 1
), places AS (
    SELECT 'most_awarded_drivers' AS mart, driver_id, place
    FROM results JOIN good USING (delivered_at)
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at DESC) = 1
    UNION ALL
    SELECT 'most_pole_position_drivers', driver_id, place
    FROM qualifying JOIN good USING (delivered_at)
    QUALIFY row_number() OVER (
        PARTITION BY qualify_id, race_id, driver_id, constructor_id ORDER BY delivered_at DESC) = 1
)
SELECT 'silver' AS layer, table_name, delivered_at AS ingestion_timestamp,
       NULL::VARCHAR AS driver_name, count(*) AS total
FROM silver GROUP BY table_name, delivered_at
UNION ALL
SELECT 'gold', mart, NULL, driver_name, count(*)
FROM places JOIN good_drivers USING (driver_id)
WHERE regexp_full_match(place, ' *0*1 *')
GROUP BY mart, driver_id, driver_name
