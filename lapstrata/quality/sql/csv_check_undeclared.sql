WITH keys AS (
    SELECT file_name, list(header) AS key_names FROM csv_layouts WHERE column_no <= key_width GROUP BY ALL
), verdicts AS (
    SELECT file_id, file_name, cells AS names,
           CASE WHEN key_names IS NULL THEN 'unlisted_file'
                WHEN cells IS NULL THEN 'no_header'
                WHEN list_contains(cells, '') OR list_unique(cells) < len(cells) THEN 'bad_header'
                WHEN NOT list_has_all(cells, key_names) THEN 'missing_key'
                ELSE 'accepted'
           END AS verdict
    FROM source_files LEFT JOIN keys USING (file_name)
    LEFT JOIN (SELECT file_id, cells FROM csv_lines WHERE line_no = 1 AND line <> '') USING (file_id)
), data_lines AS (
    SELECT *, coalesce(len(cells) = len(names), false) AS well_formed
    FROM csv_lines JOIN verdicts USING (file_id, file_name)
    WHERE verdict = 'accepted' AND line_no > 1 AND line <> ''
), filled_cells AS (
    -- fits says whether a cell is an int, a bigint, a double and a date.
    SELECT *, [
        regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS INT) IS NOT NULL,
        regexp_full_match(cell, '-?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL,
        regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'),
        regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(cell AS DATE) IS NOT NULL
    ] AS fits
    FROM (SELECT file_id, file_name, delivered_at, line_no, unnest(names) AS header, unnest(cells) AS cell
          FROM data_lines WHERE well_formed)
    WHERE cell NOT IN ('', '\N')
), fixed AS (
    SELECT file_name, header, list_position(
        [bool_and(fits[1]), bool_and(fits[2]), bool_and(fits[3]), bool_and(fits[4])], true) AS type_no
    FROM filled_cells
    JOIN (SELECT file_name, min(delivered_at) AS delivered_at FROM data_lines WHERE well_formed GROUP BY ALL)
    USING (file_name, delivered_at)
    GROUP BY ALL
), misfits AS (
    SELECT DISTINCT file_id, line_no, true AS misfit
    FROM filled_cells JOIN fixed USING (file_name, header) WHERE NOT fits[type_no]
)
SELECT file_id, file_name, verdict,
       count(*) FILTER (well_formed) - count(misfit) AS loadable_lines,
       count(*) FILTER (NOT well_formed) AS malformed_lines,
       count(misfit) AS misfit_lines,
       min(line_no) FILTER (misfit OR NOT well_formed) AS first_bad_line
FROM verdicts
LEFT JOIN (SELECT file_id, line_no, well_formed FROM data_lines) USING (file_id)
LEFT JOIN misfits USING (file_id, line_no)
GROUP BY ALL
