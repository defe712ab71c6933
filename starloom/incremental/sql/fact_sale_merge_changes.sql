SELECT * FROM sale_rows
WHERE last_change_id IN (SELECT change_id FROM last_changes WHERE change_type <> 'D')
   OR invoice_line_id NOT IN (SELECT invoice_line_id FROM invoice_line_changes)
