SELECT h.drop_id, h.file_name, h.table_name, h.rows_in_file, count(r.line_no) AS rows_loaded,
       if(rows_loaded = h.rows_in_file, 'PASS', 'FAIL') AS status
FROM file_headers h LEFT JOIN file_records r USING (drop_id, folder, file_name)
WHERE h.folder = 'base' AND len(h.absent) = 0
GROUP BY h.drop_id, h.file_name, h.table_name, h.rows_in_file
