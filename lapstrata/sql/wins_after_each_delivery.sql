-- The wins leaderboard as it stood after each delivery of drivers or results.
WITH runs AS (
    SELECT delivered_at AS run_stamp, (row_number() OVER (ORDER BY delivered_at))::INT AS run_no,
           row_number() OVER (ORDER BY delivered_at DESC) - 1 AS runs_ago
    FROM (SELECT delivered_at FROM drivers UNION SELECT delivered_at FROM results)
), drivers_then AS (
    FROM runs JOIN drivers ON delivered_at <= run_stamp
    QUALIFY row_number() OVER (PARTITION BY run_no, driver_id ORDER BY delivered_at DESC) = 1
), results_then AS (
    SELECT run_no, driver_id, place FROM runs JOIN results ON delivered_at <= run_stamp
    QUALIFY row_number() OVER (PARTITION BY run_no, result_id ORDER BY delivered_at DESC) = 1
)
SELECT run_no, run_stamp, runs_ago, driver_id, driver_ref, code,
       forename || ' ' || surname AS driver_name, count(*) AS total_wins
FROM drivers_then JOIN results_then USING (run_no, driver_id)
WHERE regexp_full_match(place, ' *0*1 *')
GROUP BY ALL
