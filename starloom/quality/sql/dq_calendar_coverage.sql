WITH dates(table_name, column_name, day) AS (
    SELECT 'sales_orders', 'order_date', order_date FROM distinct_orders
    UNION ALL SELECT 'sales_orders', 'expected_delivery_date', expected_delivery_date FROM distinct_orders
    UNION ALL SELECT 'sales_orders', 'picking_completed_when', picking_completed_when::DATE FROM distinct_orders
    UNION ALL SELECT 'invoices', 'invoice_date', invoice_date FROM distinct_invoices
    UNION ALL SELECT 'invoices', 'confirmed_delivery_time', confirmed_delivery_time::DATE FROM distinct_invoices
)
SELECT table_name, column_name, min(day) AS earliest, max(day) AS latest, count(*) - count(day) AS undated,
       count(*) FILTER (year(day) < 2012) AS before_calendar,
       count(*) FILTER (year(day) BETWEEN 2012 AND 2030) AS within_calendar,
       count(*) FILTER (year(day) > 2030) AS after_calendar
FROM dates
GROUP BY ALL
