WITH lines AS (
    SELECT invoice_id, stock_item_id, quantity FROM last_changes WHERE change_type <> 'D'
    UNION ALL
    SELECT invoice_id, stock_item_id, quantity FROM distinct_invoice_lines ANTI JOIN last_changes USING (invoice_line_id)
), billed AS (
    SELECT i.order_id, l.stock_item_id, sum(l.quantity)::BIGINT AS quantity, min(i.invoice_date) AS invoice_date
    FROM lines l JOIN distinct_invoices i USING (invoice_id)
    GROUP BY ALL
), first_lines AS (
    SELECT order_id, stock_item_id, min(order_line_id) AS order_line_id FROM distinct_order_lines GROUP BY ALL
), rebilled AS (
    SELECT f.order_line_id, coalesce(b.quantity, 0) AS invoiced_quantity, date_key_of(b.invoice_date) AS invoice_date_key,
           (b.invoice_date - o.order_date)::INTEGER AS days_order_to_invoice
    FROM distinct_order_lines f
    LEFT JOIN first_lines l ON l.order_line_id = f.order_line_id
    LEFT JOIN billed b ON b.order_id = l.order_id AND b.stock_item_id = l.stock_item_id
    LEFT JOIN distinct_orders o ON o.order_id = f.order_id
)
SELECT order_line_id, f.order_id, f.stock_item_key, f.ordered_quantity, r.* EXCLUDE (order_line_id),
       f.invoiced_quantity <> r.invoiced_quantity OR f.invoice_date_key <> r.invoice_date_key
           OR f.days_order_to_invoice IS DISTINCT FROM r.days_order_to_invoice AS is_rebilled
FROM fact_order_build f JOIN rebilled r USING (order_line_id)
