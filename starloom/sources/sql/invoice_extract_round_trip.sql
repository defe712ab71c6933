SELECT invoice_id, order_id,
       read_day(invoice_date) AS invoice_date,
       read_text(delivery_instructions) AS delivery_instructions,
       read_moment(confirmed_delivery_time) AS confirmed_delivery_time,
       read_text(confirmed_received_by) AS confirmed_received_by
FROM invoices
