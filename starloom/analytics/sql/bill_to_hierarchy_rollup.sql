-- Trees are walked down from their heads, each customer keeping the path that leads to it.
WITH RECURSIVE members AS (
    SELECT c.customer_id, nullif(c.bill_to_customer_id, c.customer_id) AS payer, coalesce(sum(l.gross), 0) AS own_sales
    FROM customer_rows c LEFT JOIN sold_lines l ON l.named_customer_id = c.customer_id
    WHERE c.is_latest
    GROUP BY ALL
), reached(customer_id, path, own_sales) AS (
    SELECT m.customer_id, [m.customer_id], m.own_sales FROM members m ANTI JOIN members p ON p.customer_id = m.payer
    UNION ALL
    SELECT m.customer_id, list_append(r.path, m.customer_id), m.own_sales
    FROM reached r JOIN members m ON m.payer = r.customer_id
), totals AS (
    SELECT above AS customer_id, sum(own_sales) AS rolled_up_sales
    FROM (SELECT unnest(path) AS above, own_sales FROM reached) GROUP BY ALL
)
SELECT customer_id, path[1] AS head_customer_id, len(path) - 1 AS depth, members.own_sales, rolled_up_sales
FROM members LEFT JOIN reached USING (customer_id) LEFT JOIN totals USING (customer_id)
