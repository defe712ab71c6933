WITH delivered AS (SELECT DISTINCT * FROM customer_extracts)
SELECT c.effective_date, c.customer_id, read_text(c.customer_name) AS customer_name, c.bill_to_customer_id,
       read_text(payer.customer_name) AS bill_to_customer_name,
       coalesce(category.name, 'Unknown') AS customer_category_name, coalesce(grp.name, 'N/A') AS buying_group_name,
       read_text(contact.full_name) AS primary_contact_name, method.name AS delivery_method_name,
       c.delivery_city_id, city.city_name AS delivery_city_name, city.state_province_name AS delivery_state_province,
       read_money(c.credit_limit) AS credit_limit, read_integer(c.payment_days) AS payment_days,
       read_day(c.account_opened_date) AS account_opened_date,
       read_rate(c.standard_discount_percentage) AS standard_discount_percentage,
       read_flag(c.is_on_credit_hold) AS is_on_credit_hold, read_text(c.phone_number) AS phone_number,
       read_text(c.website_url) AS website_url, read_text(c.delivery_address_line) AS delivery_address_line,
       md5(concat(customer_category_name, '|', buying_group_name, '|', c.delivery_city_id)) AS scd_hash
FROM delivered c
LEFT JOIN delivered payer ON payer.customer_id = c.bill_to_customer_id AND payer.effective_date = c.effective_date
LEFT JOIN code_names category
  ON category.list_name = 'customer_category' AND category.lookup_id = c.customer_category_id
LEFT JOIN code_names grp ON grp.list_name = 'buying_group' AND grp.lookup_id = c.buying_group_id
LEFT JOIN code_names method ON method.list_name = 'delivery_method' AND method.lookup_id = c.delivery_method_id
LEFT JOIN people contact ON contact.person_id = c.primary_contact_person_id
LEFT JOIN dim_city_build city ON city.city_id = c.delivery_city_id
