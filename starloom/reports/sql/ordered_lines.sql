-- Order lines with their order, their value and what was picked short.
SELECT l.order_id, l.stock_item_id, l.quantity, l.quantity * l.unit_price::DECIMAL(38, 2) AS net,
       net + round(net * l.tax_rate) * 0.01 AS gross,
       if(l.quantity > l.picked_quantity, l.quantity::BIGINT - l.picked_quantity, 0) AS short,
       short * l.unit_price::DECIMAL(38, 2) AS short_value,
       o.order_date, o.backorder_order_id, o.salesperson_person_id,
       if(c.customer_id IS NULL, 'Unknown', c.latest_name) AS customer_name
FROM distinct_order_lines l
LEFT JOIN distinct_orders o ON o.order_id = l.order_id
LEFT JOIN customer_rows c ON c.customer_id = o.customer_id AND o.order_date BETWEEN c.counts_from AND c.counts_until
