WITH billed AS (
    SELECT i.order_id, l.stock_item_id, sum(l.quantity)::BIGINT AS quantity, min(i.invoice_date) AS invoice_date
    FROM distinct_invoice_lines l JOIN distinct_invoices i USING (invoice_id)
    GROUP BY ALL
), lines AS (
    SELECT *, if(quantity > picked_quantity, quantity::BIGINT - picked_quantity, 0) AS short,
           TRY_CAST(quantity * unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)) AS net,
           TRY_CAST(round(net::DECIMAL(38, 2) * tax_rate) * 0.01 AS DECIMAL(18, 2)) AS tax,
           if(order_line_id = min(order_line_id) OVER (PARTITION BY order_id, stock_item_id),
              order_id, NULL) AS billed_order
    FROM distinct_order_lines
)
SELECT l.order_line_id, l.order_id, o.backorder_order_id, coalesce(v.customer_key, -1) AS customer_key,
       coalesce(city.city_key, -1) AS city_key, coalesce(item.stock_item_key, -1) AS stock_item_key,
       coalesce(seller.employee_key, -1) AS salesperson_key, coalesce(picker.employee_key, -1) AS picker_key,
       date_key_of(o.order_date) AS order_date_key, date_key_of(o.expected_delivery_date) AS expected_delivery_date_key,
       date_key_of(o.picking_completed_when) AS picked_date_key, date_key_of(b.invoice_date) AS invoice_date_key,
       l.quantity AS ordered_quantity, l.picked_quantity, l.short AS backordered_quantity,
       l.short > 0 AS is_backordered,
       coalesce(b.quantity, 0) AS invoiced_quantity, l.unit_price, l.tax_rate,
       l.net AS total_excluding_tax, l.tax AS tax_amount,
       TRY_CAST(l.net::DECIMAL(38, 2) + l.tax AS DECIMAL(18, 2)) AS total_including_tax,
       TRY_CAST(l.short * l.unit_price::DECIMAL(38, 2) AS DECIMAL(18, 2)) AS backordered_amount_excluding_tax,
       (b.invoice_date - o.order_date)::INTEGER AS days_order_to_invoice
FROM lines l
LEFT JOIN billed b ON b.order_id = l.billed_order AND b.stock_item_id = l.stock_item_id
LEFT JOIN distinct_orders o ON o.order_id = l.order_id
ASOF LEFT JOIN dim_customer_merge v ON v.customer_id = o.customer_id AND o.order_date >= v.effective_start_date
LEFT JOIN dim_city_build city ON city.city_id = v.delivery_city_id
LEFT JOIN dim_stock_item_build item ON item.stock_item_id = l.stock_item_id
LEFT JOIN dim_employee_build seller ON seller.person_id = o.salesperson_person_id
LEFT JOIN dim_employee_build picker ON picker.person_id = o.picked_by_person_id
