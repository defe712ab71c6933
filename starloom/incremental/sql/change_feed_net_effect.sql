SELECT c.invoice_line_id, c.changes, c.change_id AS last_change_id,
       CASE WHEN c.change_type = 'D' AND l.copies > 0 THEN 'delete' WHEN c.change_type = 'D' THEN 'none'
            WHEN l.copies > 0 THEN 'update' ELSE 'insert' END AS net_action,
       coalesce(CASE WHEN c.change_type <> 'D' THEN c.quantity END, 0)::BIGINT
           - coalesce(l.quantity, 0) AS quantity_delta,
       coalesce(CASE WHEN c.change_type <> 'D' THEN c.extended_price END, 0)::DECIMAL(38, 2)
           - coalesce(l.extended_price, 0) AS sales_delta
FROM last_changes c LEFT JOIN distinct_invoice_lines l USING (invoice_line_id)
