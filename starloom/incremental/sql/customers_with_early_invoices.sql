-- The placeholders that early invoices call for, without their surrogate keys.
WITH early AS (
    SELECT i.customer_id, count(*) AS early_invoices, min(i.invoice_date) AS first_invoice_date
    FROM distinct_invoices i
    ANTI JOIN customer_rows c ON c.customer_id = i.customer_id AND c.counts_from <= i.invoice_date
    WHERE i.customer_id IS NOT NULL AND i.invoice_date IS NOT NULL
    GROUP BY ALL
)
SELECT early.*, c.effective_date AS completed_on, c.effective_date IS NULL AS is_inferred,
       if(is_inferred, 'Unknown', c.customer_name) AS customer_name,
       coalesce(c.customer_category_name, 'Unknown') AS customer_category_name
FROM early LEFT JOIN customer_rows c ON c.customer_id = early.customer_id
QUALIFY row_number() OVER (PARTITION BY early.customer_id ORDER BY c.effective_date) = 1
