WITH undisputed AS (
    SELECT * FROM (SELECT DISTINCT * FROM qualifying)
    QUALIFY count(*) OVER (PARTITION BY qualify_id, delivered_at) = 1
), places AS (
    SELECT driver_id, place, false AS rekeyed FROM current_qualifying
    UNION ALL
    SELECT driver_id, place, true FROM undisputed
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY qualify_id)
)
SELECT driver_id, forename || ' ' || surname AS driver_name,
       count(*) FILTER (NOT rekeyed) AS poles_before, count(*) FILTER (rekeyed) AS poles_after
FROM places JOIN current_drivers USING (driver_id)
WHERE regexp_full_match(place, ' *0*1 *')
GROUP BY ALL
