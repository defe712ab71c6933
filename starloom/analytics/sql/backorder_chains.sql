-- Chains are walked backwards from their ends, one link at a time; orders that are never reached lie on loops.
WITH RECURSIVE reached(order_id, final_order_id, final_date, hops) AS (
    SELECT o.order_id, o.order_id, o.order_date, 0::BIGINT
    FROM distinct_orders o ANTI JOIN sales_orders successor ON successor.order_id = o.backorder_order_id
    UNION ALL
    SELECT o.order_id, r.final_order_id, r.final_date, r.hops + 1
    FROM reached r JOIN distinct_orders o ON o.backorder_order_id = r.order_id
)
SELECT order_id, final_order_id, hops, (final_date - order_date)::INTEGER AS days_waited, hops IS NULL AS ends_in_loop
FROM distinct_orders LEFT JOIN reached USING (order_id)
WHERE backorder_order_id IS NOT NULL
