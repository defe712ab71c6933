SELECT l.customer_category_name AS category_then, coalesce(c.customer_category_name, 'Unknown') AS category_now,
       count(DISTINCT l.named_customer_id) AS customers, count(*) AS line_count, sum(l.net) AS sales_excluding_tax,
       sum(l.line_profit) AS profit
FROM sold_lines l LEFT JOIN customer_rows c ON c.customer_id = l.named_customer_id AND c.is_latest
GROUP BY ALL
