-- Each way in which the name or header of a file departs from the declared layouts.
WITH layouts AS (
    SELECT file_name, list(header ORDER BY column_no) AS layout FROM csv_layouts GROUP BY ALL
), files AS (
    SELECT file_id, file_name, layout, cells
    FROM source_files
    LEFT JOIN layouts USING (file_name)
    LEFT JOIN (SELECT file_id, cells FROM csv_lines WHERE line_no = 1 AND line <> '')
    USING (file_id)
), mentions AS (
    SELECT file_id, header, column_no, list_position(cells, header) AS first_at,
           len([cell FOR cell IN cells IF cell = header]) AS times
    FROM files JOIN csv_layouts USING (file_name)
), findings AS (
    SELECT file_id, 'unlisted_file' AS finding, NULL AS column_name FROM files WHERE layout IS NULL
    UNION SELECT file_id, 'no_header', NULL FROM files WHERE layout IS NOT NULL AND cells IS NULL
    UNION SELECT file_id, 'missing_column', header FROM mentions WHERE times = 0
    UNION SELECT file_id, 'repeated_column', header FROM mentions WHERE times > 1
    UNION SELECT file_id, 'extra_column',
                 unnest([cell FOR cell IN cells IF NOT list_contains(layout, cell)]) FROM files
    UNION SELECT file_id, 'reordered', NULL FROM mentions a JOIN mentions b USING (file_id)
          WHERE a.column_no < b.column_no AND a.first_at > b.first_at
)
SELECT findings.*, file_name, delivered_at FROM findings JOIN source_files USING (file_id)
