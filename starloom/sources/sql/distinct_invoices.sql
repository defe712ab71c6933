SELECT * REPLACE (
    read_day(invoice_date) AS invoice_date,
    read_moment(confirmed_delivery_time) AS confirmed_delivery_time)
FROM (SELECT *, count(*) AS copies FROM invoices GROUP BY ALL)
