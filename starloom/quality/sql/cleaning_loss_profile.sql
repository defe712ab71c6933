WITH cells AS (
    SELECT 'sales_orders' AS table_name, * FROM (SELECT DISTINCT * FROM sales_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_date, expected_delivery_date, is_undersupply_backordered, picking_completed_when))
    UNION ALL BY NAME
    SELECT 'order_lines' AS table_name, * FROM (SELECT DISTINCT * FROM order_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        quantity, unit_price, tax_rate, picked_quantity, picking_completed_when))
    UNION ALL BY NAME
    SELECT 'invoices' AS table_name, * FROM (SELECT DISTINCT * FROM invoices)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        invoice_date, total_dry_items, total_chiller_items, confirmed_delivery_time))
    UNION ALL BY NAME
    SELECT 'invoice_lines' AS table_name, * FROM (SELECT DISTINCT * FROM invoice_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        quantity, unit_price, tax_rate, tax_amount, line_profit, extended_price))
), judged AS (
    SELECT table_name, column_name, read_text(cell) IS NULL AS is_missing,
           CASE WHEN column_name LIKE '%date' THEN read_day(cell) IS NOT NULL
                WHEN column_name LIKE '%when' OR column_name LIKE '%time' THEN read_moment(cell) IS NOT NULL
                WHEN column_name LIKE 'is%' THEN read_flag(cell) IS NOT NULL
                WHEN column_name LIKE '%quantity' OR column_name LIKE '%items' THEN read_integer(cell) IS NOT NULL
                WHEN column_name = 'tax_rate' THEN read_rate(cell) IS NOT NULL
                ELSE read_money(cell) IS NOT NULL END AS is_readable
    FROM cells
)
SELECT table_name, column_name, count(*) FILTER (is_missing) AS missing_values,
       count(*) FILTER (NOT is_missing AND NOT is_readable) AS unreadable_values,
       count(*) FILTER (is_readable) AS readable_values
FROM judged
GROUP BY ALL
