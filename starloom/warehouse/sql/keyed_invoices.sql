SELECT i.invoice_id, i.order_id, v.customer_key, payer.customer_key AS bill_to_customer_key, city.city_key,
       staff.employee_key, i.invoice_date, i.confirmed_delivery_time::DATE AS delivered_on, o.order_date
FROM distinct_invoices i
LEFT JOIN distinct_orders o ON o.order_id = i.order_id
ASOF LEFT JOIN dim_customer_merge v ON v.customer_id = i.customer_id AND i.invoice_date >= v.effective_start_date
ASOF LEFT JOIN dim_customer_merge payer
  ON payer.customer_id = i.bill_to_customer_id AND i.invoice_date >= payer.effective_start_date
LEFT JOIN dim_city_build city ON city.city_id = v.delivery_city_id
LEFT JOIN dim_employee_build staff ON staff.person_id = i.salesperson_person_id
