SELECT season, status_text, count(*) AS entries,
       count(*) / sum(count(*)) OVER (PARTITION BY season) AS share, avg(laps) AS mean_laps
FROM current_results
LEFT JOIN current_races USING (race_id)
LEFT JOIN current_statuses USING (status_id)
GROUP BY season, status_text
