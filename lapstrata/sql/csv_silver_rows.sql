-- What the silver tables hold once every delivery of CSV files has been upserted.
WITH distinct_rows AS (
    SELECT DISTINCT file_name, delivered_at, v, v[:key_width] AS row_key,
           list_count(v[:key_width]) = key_width AS keyed
    FROM csv_data_lines JOIN csv_layouts USING (file_name)
    WHERE reason IS NULL AND column_no = 1
), accepted AS (
    SELECT * FROM distinct_rows
    QUALIFY NOT keyed OR count(*) OVER (PARTITION BY file_name, delivered_at, row_key) = 1
)
SELECT file_name, delivered_at, v FROM accepted
QUALIFY NOT keyed OR delivered_at = max(delivered_at) OVER (PARTITION BY file_name, row_key)
