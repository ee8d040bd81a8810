-- Walk through each file's lines, gluing a line to the text before it while a quote is open.
WITH RECURSIVE pieces AS (
    SELECT file_id, unnest(lines) AS piece, generate_subscripts(lines, 1) AS piece_no,
           len(lines) AS last_no
    FROM (SELECT file_id, regexp_extract_all(csv_text, '[^\n]*\n|[^\n]+') AS lines
          FROM source_files WHERE file_name = 'circuits.csv')
), walk AS (
    SELECT file_id, piece_no, last_no, '' AS record, false AS is_open FROM pieces WHERE piece_no = 1
    UNION ALL
    SELECT file_id, piece_no, last_no, record, regexp_full_match(
        record, '(("([^"]|"")*"([^",][^,]*)?|[^",][^,]*)?,)*"([^"]|"")*')
    FROM (SELECT pieces.*, CASE WHEN is_open THEN record ELSE '' END || piece AS record
          FROM walk JOIN pieces
            ON pieces.file_id = walk.file_id AND pieces.piece_no = walk.piece_no + 1)
), records AS (
    SELECT file_id, regexp_replace(record, '\r?\n\z', '') || ',' AS record
    FROM walk WHERE NOT is_open
), split AS (
    SELECT file_id, [
        CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS cells
    FROM records WHERE regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)+')
), picked AS (
    SELECT file_id, [nullif(nullif(cells[place], ''), '\N') FOR place IN positions] AS v
    FROM split JOIN csv_usable_files USING (file_id) WHERE len(cells) = width
)
SELECT file_id, TRY_CAST(v[1] AS BIGINT) AS circuit_id, v[2] AS circuit_ref, v[3] AS circuit_name,
       v[4] AS locality, v[5] AS country, TRY_CAST(v[6] AS DOUBLE) AS lat,
       TRY_CAST(v[7] AS DOUBLE) AS lng, TRY_CAST(v[8] AS INT) AS alt, v[9] AS url
FROM picked
WHERE (v[1] IS NULL OR regexp_full_match(v[1], '-?[0-9]+') AND circuit_id IS NOT NULL)
  AND (v[6] IS NULL OR regexp_full_match(v[6], '-?[0-9]+(\.[0-9]+)?'))
  AND (v[7] IS NULL OR regexp_full_match(v[7], '-?[0-9]+(\.[0-9]+)?'))
  AND (v[8] IS NULL OR regexp_full_match(v[8], '-?[0-9]+') AND alt IS NOT NULL)
