WITH checked AS (
    SELECT unnest(['sales_orders', 'order_lines', 'invoices', 'invoice_lines', 'stock_items', 'people', 'cities',
                   'customer_extracts', 'customer_category', 'buying_group', 'delivery_method', 'color', 'package_type',
                   'stock_group', 'supplier', 'state_province', 'country']) AS table_name
), counted AS (
    SELECT table_name, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS pk_not_null,
           count(*) FILTER (n > 1) AS pk_unique
    FROM checked LEFT JOIN (SELECT table_name, id, count(*) AS n FROM source_keys GROUP BY ALL) USING (table_name)
    GROUP BY ALL
)
SELECT check_name, table_name, 'CRITICAL' AS severity, failed_rows, status_of(severity, failed_rows) AS status
FROM counted UNPIVOT (failed_rows FOR check_name IN (pk_not_null, pk_unique))
