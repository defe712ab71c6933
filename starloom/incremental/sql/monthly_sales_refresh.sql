WITH lines AS (
    SELECT invoice_id, extended_price, tax_amount, true AS is_before,
           invoice_line_id NOT IN (SELECT invoice_line_id FROM invoice_line_changes) AS is_after
    FROM distinct_invoice_lines
    UNION ALL
    SELECT invoice_id, extended_price, tax_amount, false, true FROM last_changes WHERE change_type <> 'D'
)
SELECT month_of(invoice_date) AS calendar_month, count(*) FILTER (is_before) AS lines_before,
       count(*) FILTER (is_after) AS lines_after, count(DISTINCT l.invoice_id) FILTER (is_after) AS invoices_after,
       sum(extended_price::DECIMAL(38, 2) - tax_amount) FILTER (is_before) AS sales_before,
       sum(extended_price::DECIMAL(38, 2) - tax_amount) FILTER (is_after) AS sales_after,
       bool_or(is_before <> is_after) AS is_refreshed
FROM lines l LEFT JOIN distinct_invoices i ON i.invoice_id = l.invoice_id
GROUP BY ALL
