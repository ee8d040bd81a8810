WITH headers AS (
    SELECT file_id, list(finding) AS kinds,
           array_to_string(list_sort(list(concat_ws(' ', finding, column_name))), ', ') AS spelled
    FROM csv_findings GROUP BY file_id
), judged AS (
    SELECT file_id, file_name, delivered_at, width IS NOT NULL AS usable,
           count(line_no) - count(reason) AS sound_lines,
           count(*) FILTER (reason = 'quoting') AS quoting_faults,
           count(*) FILTER (reason = 'cell_count') AS cell_count_faults,
           count(*) FILTER (reason = 'cell_type') AS cell_type_faults,
           (min(line_no) FILTER (reason IS NOT NULL))::BIGINT AS first_bad_line
    FROM source_files
    LEFT JOIN csv_usable_files USING (file_id)
    LEFT JOIN (SELECT file_id, line_no, reason FROM csv_data_lines) USING (file_id)
    GROUP BY ALL
)
SELECT judged.*,
       CASE WHEN usable THEN NULL
            WHEN kinds[1] IN ('unlisted_file', 'no_header') THEN kinds[1]
            WHEN list_contains(kinds, 'repeated_column') THEN 'bad_header'
            ELSE 'missing_column'
       END AS reason,
       coalesce(spelled, '') AS findings
FROM judged LEFT JOIN headers USING (file_id)
