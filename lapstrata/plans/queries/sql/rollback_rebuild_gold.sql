WITH bad AS (
    SELECT max(delivered_at) FROM (
        SELECT delivered_at FROM drivers
        UNION SELECT delivered_at FROM results
        UNION SELECT delivered_at FROM qualifying
    )
), good_drivers AS (
    SELECT driver_id, forename || ' ' || surname AS driver_name
    FROM drivers WHERE delivered_at < (FROM bad)
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY delivered_at DESC) = 1
), places AS (
    SELECT 'most_awarded_drivers' AS mart, driver_id, place
    FROM results WHERE delivered_at < (FROM bad)
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY delivered_at DESC) = 1
    UNION ALL
    SELECT 'most_pole_position_drivers', driver_id, place
    FROM qualifying WHERE delivered_at < (FROM bad)
    QUALIFY row_number() OVER (
        PARTITION BY qualify_id, race_id, driver_id, constructor_id ORDER BY delivered_at DESC) = 1
)
SELECT mart, driver_name, count(*) AS total
FROM places JOIN good_drivers USING (driver_id)
WHERE regexp_full_match(place, ' *0*1 *')
GROUP BY mart, driver_id, driver_name
