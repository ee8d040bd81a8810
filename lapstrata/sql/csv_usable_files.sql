-- The files whose header names each layout column once, with where each of those stands.
SELECT file_id, len(any_value(cells)) AS width,
       list(list_position(cells, header) ORDER BY column_no) AS positions,
       list(cell_type ORDER BY column_no) AS cell_types
FROM csv_lines JOIN csv_layouts USING (file_name)
WHERE line_no = 1
GROUP BY file_id
HAVING bool_and(len([cell FOR cell IN cells IF cell = header]) = 1)
