-- Every value of every link between source tables, and one null per link so that an empty table has a row too.
WITH links(table_name, link, parent_table, ids) AS (
    SELECT 'customer_extracts', 'customer_category_id', 'customer_category', list(customer_category_id)
    FROM latest_extract
    UNION ALL SELECT 'customer_extracts', 'buying_group_id', 'buying_group', list(buying_group_id) FROM latest_extract
    UNION ALL SELECT 'customer_extracts', 'delivery_city_id', 'cities', list(delivery_city_id) FROM latest_extract
    UNION ALL SELECT 'customer_extracts', 'bill_to_customer_id', 'customer_extracts', list(bill_to_customer_id)
              FROM latest_extract
    UNION ALL SELECT 'customer_extracts', 'primary_contact_person_id', 'people', list(primary_contact_person_id)
              FROM latest_extract
    UNION ALL SELECT 'sales_orders', 'customer_id', 'customer_extracts', list(customer_id) FROM sales_orders
    UNION ALL SELECT 'sales_orders', 'salesperson_person_id', 'people', list(salesperson_person_id) FROM sales_orders
    UNION ALL SELECT 'order_lines', 'order_id', 'sales_orders', list(order_id) FROM order_lines
    UNION ALL SELECT 'order_lines', 'stock_item_id', 'stock_items', list(stock_item_id) FROM order_lines
    UNION ALL SELECT 'invoices', 'order_id', 'sales_orders', list(order_id) FROM invoices
    UNION ALL SELECT 'invoices', 'customer_id', 'customer_extracts', list(customer_id) FROM invoices
    UNION ALL SELECT 'invoices', 'salesperson_person_id', 'people', list(salesperson_person_id) FROM invoices
    UNION ALL SELECT 'invoice_lines', 'invoice_id', 'invoices', list(invoice_id) FROM invoice_lines
    UNION ALL SELECT 'invoice_lines', 'stock_item_id', 'stock_items', list(stock_item_id) FROM invoice_lines
    UNION ALL SELECT 'cities', 'state_province_id', 'state_province', list(state_province_id) FROM cities
    UNION ALL SELECT 'state_province', 'country_id', 'country', list(country_id) FROM lookups
              WHERE list_name = 'state_province'
    UNION ALL SELECT 'stock_items', 'supplier_id', 'supplier', list(supplier_id) FROM stock_items
    UNION ALL SELECT 'stock_items', 'color_id', 'color', list(color_id) FROM stock_items
)
SELECT 'fk_' || link AS check_name, table_name, parent_table, unnest(list_append(ids, NULL)) AS id FROM links
