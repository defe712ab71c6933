SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, * EXCLUDE (effective_date),
       DATE '1900-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current
FROM customer_staging
WHERE effective_date = (SELECT min(effective_date) FROM customer_extracts)
UNION ALL BY NAME
SELECT * FROM unknown_customer
