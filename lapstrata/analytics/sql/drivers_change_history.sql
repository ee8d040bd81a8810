WITH openings AS (
    FROM (SELECT DISTINCT * FROM drivers)
    QUALIFY (driver_ref, car_number, code, forename, surname, dob, nationality, url)
        IS DISTINCT FROM
        lag((driver_ref, car_number, code, forename, surname, dob, nationality, url))
        OVER (PARTITION BY driver_id ORDER BY delivered_at)
)
SELECT driver_id, (row_number() OVER periods)::INT AS period_no,
       * EXCLUDE (driver_id, delivered_at),
       delivered_at AS valid_from, lead(delivered_at) OVER periods AS valid_to
FROM openings
WINDOW periods AS (PARTITION BY driver_id ORDER BY delivered_at)
