SELECT customer_id, orders_before, orders_after, last_order_before, first_order_after
FROM (SELECT customer_id, count(*) AS orders_before, max(order_date) AS last_order_before
      FROM distinct_orders WHERE order_date < '2016-01-01' GROUP BY ALL)
JOIN (SELECT customer_id, count(*) AS orders_after, min(order_date) AS first_order_after
      FROM distinct_orders WHERE order_date >= '2016-01-01' GROUP BY ALL) USING (customer_id)
