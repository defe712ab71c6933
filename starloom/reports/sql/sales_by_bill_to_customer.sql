SELECT payer.customer_id AS bill_to_customer_id, fiscal_year_of(l.invoice_date) AS fiscal_year,
       if(payer.customer_id IS NULL, 'Unknown', payer.latest_name) AS bill_to_customer_name,
       count(DISTINCT l.invoice_id) AS invoices, count(DISTINCT l.customer_id) AS customers_served,
       sum(l.gross) AS sales_including_tax
FROM sold_lines l
LEFT JOIN customer_rows payer
  ON payer.customer_id = l.bill_to_customer_id AND l.invoice_date BETWEEN payer.counts_from AND payer.counts_until
GROUP BY 1, 2, 3
