WITH items AS (
    SELECT item.stock_item_key, (sum(l.extended_price::DECIMAL(38, 2) - l.tax_amount) * 100)::HUGEINT AS net,
           (sum(l.line_profit) * 100)::HUGEINT AS gain
    FROM distinct_invoice_lines l LEFT JOIN dim_stock_item_build item ON item.stock_item_id = l.stock_item_id
    GROUP BY 1
), shares AS (
    SELECT if(stock_group_id IS NULL, 'Unknown', stock_group_name) AS product_category, net, gain,
           row_number() OVER (PARTITION BY stock_item_key ORDER BY stock_group_id) AS k,
           count(*) OVER (PARTITION BY stock_item_key) AS n
    FROM items LEFT JOIN bridge_stock_item_group_build USING (stock_item_key)
), cents AS (
    SELECT product_category,
           sum(sign(net) * ((2 * abs(net) * k + n) // (2 * n) - (2 * abs(net) * (k - 1) + n) // (2 * n))) AS net,
           sum(sign(gain) * ((2 * abs(gain) * k + n) // (2 * n) - (2 * abs(gain) * (k - 1) + n) // (2 * n))) AS gain
    FROM shares
    GROUP BY 1
)
SELECT product_category, (net::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS sales_excluding_tax,
       (gain::DECIMAL(35, 0) * 0.01)::DECIMAL(38, 2) AS profit
FROM cents
