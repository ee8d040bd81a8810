-- The data lines of usable files. texts are their layout cells, v the same with missing ones null
-- and numbers in one spelling, and reason is null for a sound line.
WITH picked AS (
    SELECT *, [cells[place] FOR place IN positions] AS texts
    FROM csv_lines JOIN csv_usable_files USING (file_id)
    WHERE line_no > 1 AND line <> ''
), typed AS (
    SELECT *, [
        CASE WHEN cell IN ('', '\N') THEN NULL
             WHEN cell_types[i] = 'string' THEN cell
             WHEN cell_types[i] = 'int' AND regexp_full_match(cell, '-?[0-9]+')
                 THEN TRY_CAST(cell AS INT)::VARCHAR
             WHEN cell_types[i] = 'bigint' AND regexp_full_match(cell, '-?[0-9]+')
                 THEN TRY_CAST(cell AS BIGINT)::VARCHAR
             WHEN cell_types[i] = 'double' AND regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
                 THEN TRY_CAST(cell AS DOUBLE)::VARCHAR
             WHEN cell_types[i] = 'date' AND regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(cell AS DATE)::VARCHAR
        END FOR cell, i IN texts
    ] AS v
    FROM picked
)
SELECT file_id, file_name, delivered_at, line_no, line, texts, v,
       CASE WHEN cells IS NULL THEN 'quoting'
            WHEN len(cells) <> width THEN 'cell_count'
            WHEN list_count(v) < len([cell FOR cell IN texts IF cell NOT IN ('', '\N')])
                THEN 'cell_type'
       END AS reason
FROM typed
