SELECT * FROM customer_extracts WHERE effective_date = (SELECT max(effective_date) FROM customer_extracts)
