SELECT o.order_id, o.customer_id, o.order_date, o.picking_completed_when::DATE AS picked_on,
       min(i.invoice_date) AS invoiced_on,
       if(count(i.confirmed_delivery_time) = count(*), max(i.confirmed_delivery_time)::DATE, NULL) AS delivered_on,
       count(i.invoice_id) AS invoices,
       CASE WHEN delivered_on IS NOT NULL THEN 'delivered' WHEN count(i.invoice_id) > 0 THEN 'invoiced'
            WHEN picked_on IS NOT NULL THEN 'picked' ELSE 'ordered' END AS stage,
       (picked_on - o.order_date)::INTEGER AS days_until_picked,
       (invoiced_on - o.order_date)::INTEGER AS days_until_invoiced,
       (delivered_on - o.order_date)::INTEGER AS days_until_delivered
FROM distinct_orders o LEFT JOIN distinct_invoices i ON i.order_id = o.order_id
GROUP BY 1, 2, 3, 4
