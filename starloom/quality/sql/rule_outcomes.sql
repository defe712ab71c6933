-- Every rule on every distinct row that it applies to.
SELECT 'order_lines' AS table_name, order_line_id AS row_id, copies,
       unnest(['order_line_quantity_positive', 'order_line_price_not_negative']) AS check_name,
       unnest([(quantity > 0) IS NOT TRUE, (unit_price >= 0) IS NOT TRUE]) AS is_broken
FROM distinct_order_lines
UNION ALL
SELECT 'invoice_lines', invoice_line_id, copies,
       unnest(['invoice_line_quantity_positive', 'invoice_line_price_not_negative',
               'invoice_line_extended_price_formula']),
       unnest([(quantity > 0) IS NOT TRUE, (unit_price >= 0) IS NOT TRUE,
               abs(quantity * unit_price::DECIMAL(38, 2) + tax_amount - extended_price) > 0.01])
FROM distinct_invoice_lines
UNION ALL
SELECT 'sales_orders', order_id, copies, unnest(['order_date_valid', 'expected_delivery_not_before_order']),
       unnest([(order_date BETWEEN '2000-01-01' AND '2017-07-01') IS NOT TRUE, expected_delivery_date < order_date])
FROM distinct_orders
UNION ALL
SELECT 'invoices', invoice_id, i.copies,
       unnest(['invoice_date_valid', 'invoice_not_before_order', 'delivery_not_before_invoice']),
       unnest([(invoice_date BETWEEN '2000-01-01' AND '2017-07-01') IS NOT TRUE, invoice_date < order_date,
               confirmed_delivery_time < invoice_date])
FROM distinct_invoices i LEFT JOIN distinct_orders USING (order_id)
