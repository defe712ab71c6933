-- Every extract row with the days on which it is the customer's row, and what the customer's latest row says.
SELECT *,
       if(effective_date = min(effective_date) OVER (), DATE '1900-01-01', effective_date) AS counts_from,
       coalesce(lead(effective_date) OVER customer - 1, DATE '9999-12-31') AS counts_until,
       lead(effective_date) OVER customer IS NULL AS is_latest,
       lag(scd_hash) OVER customer IS DISTINCT FROM scd_hash AS opens_version,
       first_value(customer_name) OVER (PARTITION BY customer_id ORDER BY effective_date DESC) AS latest_name
FROM customer_staging
WINDOW customer AS (PARTITION BY customer_id ORDER BY effective_date)
