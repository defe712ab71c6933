WITH ordered AS (
    SELECT s.stock_item_id AS item, month_of(order_date) AS month, count(*) AS n, sum(quantity)::BIGINT AS units,
           sum(net) AS amount
    FROM ordered_lines l LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id GROUP BY ALL
), sold AS (
    SELECT s.stock_item_id AS item, month_of(invoice_date) AS month, count(*) AS n, sum(quantity)::BIGINT AS units,
           sum(net) AS amount
    FROM sold_lines l LEFT JOIN stock_items s ON s.stock_item_id = l.stock_item_id GROUP BY ALL
)
SELECT coalesce(o.item, s.item) AS stock_item_id, coalesce(o.month, s.month) AS calendar_month,
       coalesce(o.n, 0) AS order_lines, coalesce(s.n, 0) AS invoice_lines, o.units AS ordered_quantity,
       s.units AS invoiced_quantity, o.amount AS ordered_value, s.amount AS sales_excluding_tax
FROM ordered o FULL JOIN sold s ON o.item IS NOT DISTINCT FROM s.item AND o.month = s.month
