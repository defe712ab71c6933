WITH wanted AS (
    SELECT drop_id, unnest((SELECT list(file_name) FROM expected_files)) AS file_name
    FROM (SELECT DISTINCT drop_id FROM extract_lines)
)
SELECT drop_id, file_name,
       CASE WHEN header IS NULL THEN 'missing' WHEN header = '' AND rows_in_file = 0 THEN 'empty'
            WHEN len(absent) > 0 THEN 'columns_not_found' ELSE 'ok' END AS status,
       CASE WHEN status = 'columns_not_found' THEN array_to_string(absent, ',') END AS missing_columns
FROM wanted LEFT JOIN (SELECT * FROM file_headers WHERE folder = 'base') USING (drop_id, file_name)
