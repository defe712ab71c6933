-- Invoice lines with their invoice, and the customer's extract row and city on the invoice date.
SELECT l.invoice_line_id, l.invoice_id, l.stock_item_id, l.quantity, l.extended_price AS gross, l.line_profit,
       l.extended_price::DECIMAL(38, 2) - l.tax_amount AS net,
       i.invoice_date, i.order_id, i.customer_id AS named_customer_id, i.bill_to_customer_id, i.salesperson_person_id,
       c.customer_id, if(c.customer_id IS NULL, 'Unknown', c.latest_name) AS customer_name,
       coalesce(c.customer_category_name, 'Unknown') AS customer_category_name,
       if(city.city_id IS NULL, 'Unknown', city.city_name) AS city_name,
       if(city.city_id IS NULL, 'Unknown', city.state_province_name) AS state_province_name,
       if(city.city_id IS NULL, 'Unknown', city.sales_territory) AS sales_territory
FROM distinct_invoice_lines l
LEFT JOIN distinct_invoices i ON i.invoice_id = l.invoice_id
LEFT JOIN customer_rows c ON c.customer_id = i.customer_id AND i.invoice_date BETWEEN c.counts_from AND c.counts_until
LEFT JOIN dim_city_build city ON city.city_id = c.delivery_city_id
