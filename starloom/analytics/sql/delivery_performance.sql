WITH deliveries AS (
    SELECT month_of(invoice_date) AS calendar_month, coalesce(name, 'Unknown') AS delivery_method_name,
           confirmed_delivery_time,
           calendar_day(confirmed_delivery_time::DATE) - calendar_day(expected_delivery_date) AS delay
    FROM distinct_invoices
    LEFT JOIN distinct_orders USING (order_id)
    LEFT JOIN code_names ON list_name = 'delivery_method' AND lookup_id = delivery_method_id
)
SELECT calendar_month, delivery_method_name, count(*) AS invoices,
       count(*) - count(confirmed_delivery_time) AS undelivered, count(*) FILTER (delay <= 0) AS on_time,
       count(*) FILTER (delay > 0) AS late, avg(delay) AS avg_delay_days, max(delay)::INTEGER AS max_delay_days
FROM deliveries
GROUP BY ALL
