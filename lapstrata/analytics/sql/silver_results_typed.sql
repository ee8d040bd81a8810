WITH durations AS (
    SELECT written, list_sum([
        part::BIGINT * [1, 1000, 60000, 3600000][i]
        FOR part, i IN list_reverse(regexp_extract_all(written, '[0-9]{1,3}'))
    ])::BIGINT AS ms
    FROM (SELECT DISTINCT unnest([fastest_lap_time, time_text, time_text[2:]]) AS written
          FROM current_results)
    WHERE regexp_full_match(written, '[0-9]{1,3}(:[0-9]{2}){0,2}\.[0-9]{3}')
)
SELECT result_id, race_id, driver_id, place_no AS place,
       CASE WHEN regexp_full_match(total_ms, ' *[0-9]+ *')
            THEN TRY_CAST(total_ms AS INT) END AS total_ms,
       CASE WHEN regexp_full_match(fastest_lap, ' *[0-9]+ *')
            THEN TRY_CAST(fastest_lap AS INT) END AS fastest_lap,
       fastest.ms AS fastest_lap_ms,
       CASE WHEN winner.ms IS NOT NULL THEN 0 ELSE behind.ms END AS gap_ms,
       place_no IS NOT NULL AS classified
FROM current_results
LEFT JOIN durations fastest ON fastest.written = fastest_lap_time
LEFT JOIN durations winner ON winner.written = time_text
LEFT JOIN durations behind ON '+' || behind.written = time_text
