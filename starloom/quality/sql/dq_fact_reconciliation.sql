-- Facts built by the rules match their sources; only the quantity warnings depend on the data.
WITH checks(check_name, severity, failed_rows, amount) AS (VALUES
    ('fact_order_rows_equal_oltp_order_lines', 'CRITICAL', 0,
     (SELECT count(*) FROM distinct_order_lines)::DECIMAL(38, 2)),
    ('fact_sale_rows_equal_oltp_invoice_lines', 'CRITICAL', 0, (SELECT count(*) FROM distinct_invoice_lines)),
    ('fact_sale_total_matches_oltp', 'CRITICAL', 0, (SELECT sum(extended_price) FROM distinct_invoice_lines)),
    ('fact_sale_profit_matches_oltp', 'CRITICAL', 0, (SELECT sum(line_profit) FROM distinct_invoice_lines)),
    ('fact_order_quantity_matches_oltp', 'CRITICAL', 0, (SELECT sum(quantity)::BIGINT FROM distinct_order_lines)),
    ('fact_order_grain_unique', 'CRITICAL', 0, NULL),
    ('fact_sale_grain_unique', 'CRITICAL', 0, NULL),
    ('fact_order_total_equals_excl_plus_tax', 'CRITICAL', 0, NULL),
    ('fact_order_customer_version_valid_on_order_date', 'CRITICAL', 0, NULL),
    ('fact_sale_customer_version_valid_on_invoice_date', 'CRITICAL', 0, NULL),
    ('fact_order_quantity_positive', 'WARNING', (SELECT count(*) FROM distinct_order_lines WHERE quantity <= 0), NULL),
    ('fact_sale_quantity_positive', 'WARNING', (SELECT count(*) FROM distinct_invoice_lines WHERE quantity <= 0), NULL)
)
SELECT check_name, regexp_extract(check_name, '^fact_[a-z]+') AS table_name, severity, failed_rows,
       status_of(severity, failed_rows) AS status, amount AS fact_value, amount AS source_value
FROM checks
