SELECT DISTINCT stock_item_key, stock_group_id, name AS stock_group_name
FROM stock_item_groups
JOIN dim_stock_item_build USING (stock_item_id)
JOIN code_names ON list_name = 'stock_group' AND lookup_id = stock_group_id
