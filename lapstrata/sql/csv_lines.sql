-- Every line of every file, with its unquoted cells; these are null if the quoting is invalid.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
           FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS cells
FROM (
    SELECT file_id, file_name, delivered_at,
           unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM source_files)
)
