WITH judged AS (
    SELECT batch_id, change_type <> 'D' AS counts,
           counts AND (quantity > 0) IS NOT TRUE AS quantity_fault,
           counts AND (unit_price >= 0) IS NOT TRUE AS price_fault,
           counts AND abs(quantity * unit_price::DECIMAL(38, 2) + tax_amount - extended_price) > 0.01 AS formula_fault,
           counts AND (invoice_id NOT IN (SELECT invoice_id FROM invoices) AND invoice_id IS NOT NULL
               OR stock_item_id NOT IN (SELECT stock_item_id FROM stock_items)
                  AND stock_item_id IS NOT NULL) AS link_fault
    FROM distinct_changes
)
SELECT batch_id, count(*) FILTER (counts) AS checked, count(*) FILTER (quantity_fault) AS bad_quantity,
       count(*) FILTER (price_fault) AS bad_price, count(*) FILTER (formula_fault) AS bad_formula,
       count(*) FILTER (link_fault) AS bad_reference,
       count(*) FILTER (quantity_fault OR price_fault OR formula_fault OR link_fault) AS failed,
       CASE WHEN failed > 0.1 * checked THEN 'FAIL' WHEN failed > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM judged
GROUP BY batch_id
