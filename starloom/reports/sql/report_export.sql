SELECT * FROM (VALUES
    ('sales_by_fiscal_month', (SELECT count(*) FROM sales_by_fiscal_month), 8),
    ('top_products', (SELECT count(*) FROM top_products), 8),
    ('sales_by_product_category', (SELECT count(*) FROM sales_by_product_category), 6),
    ('top_customers', (SELECT count(*) FROM top_customers), 6),
    ('sales_by_customer_category', (SELECT count(*) FROM sales_by_customer_category), 5),
    ('sales_by_territory', (SELECT count(*) FROM sales_by_territory), 4),
    ('sales_by_state', (SELECT count(*) FROM sales_by_state), 5),
    ('top_cities', (SELECT count(*) FROM top_cities), 5),
    ('salesperson_ranking', (SELECT count(*) FROM salesperson_ranking), 8),
    ('top_orders', (SELECT count(*) FROM top_orders), 6),
    ('ordered_vs_invoiced', (SELECT count(*) FROM ordered_vs_invoiced), 4),
    ('days_to_invoice', (SELECT count(*) FROM days_to_invoice), 6),
    ('top_backordered_orders', (SELECT count(*) FROM top_backordered_orders), 9),
    ('backorder_impact_by_year', (SELECT count(*) FROM backorder_impact_by_year), 7),
    ('customer_version_history', (SELECT count(*) FROM customer_version_history), 9),
    ('sales_by_customer_version', (SELECT count(*) FROM sales_by_customer_version), 12)
) AS exports(report_name, row_count, column_count)
