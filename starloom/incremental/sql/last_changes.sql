SELECT *, count(*) OVER (PARTITION BY invoice_line_id) AS changes
FROM distinct_changes
QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY modified_when DESC, change_id DESC) = 1
