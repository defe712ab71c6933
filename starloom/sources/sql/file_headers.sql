SELECT drop_id, folder, file_name, table_name, required, line_no AS header_line_no, line_text AS header,
       count(*) OVER file - 1 AS rows_in_file,
       string_split(if(starts_with(line_text, chr(65279)), line_text[2:], line_text), ';') AS names,
       [name FOR name IN required IF NOT list_contains(names, name)] AS absent
FROM extract_lines JOIN expected_files USING (file_name)
WINDOW file AS (PARTITION BY drop_id, folder, file_name)
QUALIFY line_no = min(line_no) OVER file
