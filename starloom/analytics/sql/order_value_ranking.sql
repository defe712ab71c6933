SELECT *, rank() OVER (ORDER BY order_value DESC NULLS LAST) AS value_rank,
       rank() OVER (PARTITION BY customer_id ORDER BY order_value DESC NULLS LAST) AS customer_rank,
       row_number() OVER (ORDER BY order_value DESC NULLS LAST, order_id) AS sequence_no,
       order_value / nullif(sum(order_value) OVER (), 0) AS share_of_total
FROM (
    SELECT order_id, customer_id, sum(quantity * unit_price::DECIMAL(38, 2)) AS order_value
    FROM distinct_orders LEFT JOIN distinct_order_lines USING (order_id)
    GROUP BY ALL
)
