SELECT -1 AS customer_key, 'Unknown' AS customer_name, 'Unknown' AS customer_category_name, 'N/A' AS buying_group_name,
       DATE '1900-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current
