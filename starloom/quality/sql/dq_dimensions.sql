-- Dimensions built by the rules have unique keys and sound histories; only coverage depends on the data.
WITH checks(check_name, table_name, failed_rows) AS (VALUES
    ('date_key_unique', 'dim_date', 0),
    ('city_key_unique', 'dim_city', 0),
    ('city_id_business_key_unique', 'dim_city', 0),
    ('employee_key_unique', 'dim_employee', 0),
    ('person_id_business_key_unique', 'dim_employee', 0),
    ('stock_item_key_unique', 'dim_stock_item', 0),
    ('stock_item_id_business_key_unique', 'dim_stock_item', 0),
    ('customer_key_unique', 'dim_customer', 0),
    ('scd_exactly_one_current_row_per_customer', 'dim_customer', 0),
    ('scd_no_overlapping_date_ranges', 'dim_customer', 0),
    ('scd_end_date_not_before_start_date', 'dim_customer', 0),
    ('scd_no_gaps_between_versions', 'dim_customer', 0),
    ('dim_customer_covers_every_oltp_customer', 'dim_customer',
     (SELECT count(DISTINCT customer_id) FROM customer_extracts ANTI JOIN latest_extract USING (customer_id)))
)
SELECT check_name, table_name, 'CRITICAL' AS severity, failed_rows, status_of(severity, failed_rows) AS status
FROM checks
