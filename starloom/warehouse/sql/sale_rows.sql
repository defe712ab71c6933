-- The fact row of every line as extracted (no change_id) and of every change.
SELECT l.invoice_line_id, l.invoice_id, i.order_id, coalesce(i.customer_key, -1) AS customer_key,
       coalesce(i.bill_to_customer_key, -1) AS bill_to_customer_key, coalesce(i.city_key, -1) AS city_key,
       coalesce(item.stock_item_key, -1) AS stock_item_key, coalesce(i.employee_key, -1) AS salesperson_key,
       date_key_of(i.invoice_date) AS invoice_date_key, date_key_of(i.delivered_on) AS delivery_date_key,
       l.quantity, l.unit_price, l.tax_rate, l.tax_amount,
       TRY_CAST(l.extended_price::DECIMAL(38, 2) - l.tax_amount AS DECIMAL(18, 2)) AS total_excluding_tax,
       l.extended_price AS total_including_tax, l.line_profit AS profit,
       (i.invoice_date - i.order_date)::INTEGER AS days_order_to_invoice,
       (i.delivered_on - i.invoice_date)::INTEGER AS days_invoice_to_delivery,
       l.change_id AS last_change_id
FROM (SELECT * FROM distinct_invoice_lines UNION ALL BY NAME SELECT * FROM distinct_changes) l
LEFT JOIN keyed_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN dim_stock_item_build item ON item.stock_item_id = l.stock_item_id
