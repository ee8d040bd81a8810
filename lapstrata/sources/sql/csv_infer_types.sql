WITH cells AS (
    SELECT file_name, delivered_at, header AS column_name, texts[column_no] AS cell
    FROM csv_data_lines JOIN csv_layouts USING (file_name)
    WHERE reason IS NULL OR reason = 'cell_type'
), judged AS (
    SELECT *, 'raw' AS reading, nullif(cell, '') AS shown FROM cells
    UNION ALL
    SELECT *, 'marker', nullif(nullif(cell, ''), '\N') FROM cells
), fits AS (
    SELECT *, regexp_full_match(shown, '-?[0-9]+') AS digits,
           regexp_full_match(shown, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS dashed
    FROM judged
), types AS (
    SELECT file_name, delivered_at, column_name, reading,
           count(*) FILTER (cell = '\N') AS marker_cells,
           CASE count(shown)
               WHEN 0 THEN 'string'
               WHEN count(TRY_CAST(shown AS INT)) FILTER (digits) THEN 'int'
               WHEN count(TRY_CAST(shown AS BIGINT)) FILTER (digits) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match(shown, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
               WHEN count(TRY_CAST(shown AS DATE)) FILTER (dashed) THEN 'date'
               ELSE 'string'
           END AS guess
    FROM fits GROUP BY ALL
)
SELECT file_name, delivered_at, column_name, max(guess) FILTER (reading = 'raw') AS raw_type,
       max(guess) FILTER (reading = 'marker') AS marker_type, marker_cells
FROM types GROUP BY ALL
