WITH keys AS (
    SELECT 'fact_order' AS table_name, key, id,
           key IN ('picker_key', 'picked_date_key', 'invoice_date_key') AS is_optional
    FROM fact_order_build
    UNPIVOT (id FOR key IN (customer_key, city_key, stock_item_key, salesperson_key, order_date_key, picker_key,
                            picked_date_key, invoice_date_key))
    UNION ALL
    SELECT 'fact_sale', key, id, key = 'delivery_date_key'
    FROM fact_sale_build
    UNPIVOT (id FOR key IN (customer_key, bill_to_customer_key, city_key, stock_item_key, salesperson_key,
                            invoice_date_key, delivery_date_key))
)
SELECT table_name || '.' || key || if(is_optional, '_unknown_member_rows', '_resolves_to_dimension') AS check_name,
       table_name, if(is_optional, 'INFO', 'CRITICAL') AS severity, count(*) FILTER (id = -1) AS failed_rows,
       status_of(severity, failed_rows) AS status
FROM keys
GROUP BY table_name, key, is_optional
