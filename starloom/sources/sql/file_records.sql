-- The well-formed records of usable files; field holds the required values, unquoted, in their listed order.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"\r\n]*);', 1) AS written
    FROM extract_lines JOIN file_headers USING (drop_id, folder, file_name)
    WHERE len(absent) = 0 AND line_no > header_line_no
      AND regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"\r\n]*);)*')
), unquoted AS (
    SELECT *, [if(starts_with(value, '"'), replace(value[2:-2], '""', '"'), value) FOR value IN written] AS plain
    FROM split WHERE len(written) = len(names)
)
SELECT drop_id, folder, file_name, table_name, line_no,
       [plain[list_position(names, name)] FOR name IN required] AS field
FROM unquoted
