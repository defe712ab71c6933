SELECT row_number() OVER (ORDER BY v.effective_date, v.customer_id) AS customer_key, v.customer_id,
       l.customer_name, l.bill_to_customer_id, l.bill_to_customer_name, v.customer_category_name, v.buying_group_name,
       l.primary_contact_name, l.delivery_method_name, v.delivery_city_id, v.delivery_city_name,
       v.delivery_state_province, l.credit_limit, l.payment_days, l.account_opened_date, l.standard_discount_percentage,
       l.is_on_credit_hold, l.phone_number, l.website_url, l.delivery_address_line, v.scd_hash,
       v.counts_from AS effective_start_date,
       coalesce(lead(v.counts_from) OVER customer - 1, DATE '9999-12-31') AS effective_end_date,
       lead(v.counts_from) OVER customer IS NULL AS is_current
FROM customer_rows v JOIN customer_rows l ON l.customer_id = v.customer_id AND l.is_latest
WHERE v.opens_version
WINDOW customer AS (PARTITION BY v.customer_id ORDER BY v.effective_date)
UNION ALL BY NAME
SELECT * FROM unknown_customer
