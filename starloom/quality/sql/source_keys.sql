SELECT 'sales_orders' AS table_name, order_id AS id FROM sales_orders
UNION ALL SELECT 'order_lines', order_line_id FROM order_lines
UNION ALL SELECT 'invoices', invoice_id FROM invoices
UNION ALL SELECT 'invoice_lines', invoice_line_id FROM invoice_lines
UNION ALL SELECT 'stock_items', stock_item_id FROM stock_items
UNION ALL SELECT 'people', person_id FROM people
UNION ALL SELECT 'cities', city_id FROM cities
UNION ALL SELECT 'customer_extracts', customer_id FROM latest_extract
UNION ALL SELECT list_name, lookup_id FROM lookups
