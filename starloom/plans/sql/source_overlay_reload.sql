WITH in_use AS (
    SELECT drop_id, file_name, if(bool_or(folder = 'batch2'), 'batch2', 'base') AS folder
    FROM file_headers WHERE len(absent) = 0 AND folder IN ('base', 'batch2') GROUP BY ALL
)
SELECT drop_id, file_name, folder, count(line_no) AS rows_loaded,
       min(read_id(field[1])) AS min_key, max(read_id(field[1])) AS max_key
FROM in_use LEFT JOIN file_records USING (drop_id, folder, file_name)
GROUP BY ALL
