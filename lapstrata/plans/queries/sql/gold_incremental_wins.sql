SELECT driver_id,
       CASE WHEN b.total_wins IS NULL THEN 'insert'
            WHEN a.total_wins IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       a.driver_name, coalesce(b.total_wins, 0) AS wins_before,
       coalesce(a.total_wins, 0) AS wins_after
FROM (FROM wins_after_each_delivery WHERE runs_ago = 1) b
FULL JOIN (FROM wins_after_each_delivery WHERE runs_ago = 0) a USING (driver_id)
WHERE a.total_wins IS DISTINCT FROM b.total_wins OR a.driver_name IS DISTINCT FROM b.driver_name
   OR a.driver_ref IS DISTINCT FROM b.driver_ref OR a.code IS DISTINCT FROM b.code
