SELECT row_number() OVER (ORDER BY stock_item_id) AS stock_item_key, stock_item_id,
       read_text(stock_item_name) AS stock_item_name,
       coalesce((SELECT name FROM code_names WHERE list_name = 'color' AND lookup_id = color_id), 'N/A') AS color_name,
       coalesce(read_text(brand), 'N/A') AS brand, coalesce(read_text(item_size), 'N/A') AS size,
       (SELECT name FROM code_names
        WHERE list_name = 'package_type' AND lookup_id = unit_package_id) AS selling_package,
       (SELECT name FROM code_names
        WHERE list_name = 'package_type' AND lookup_id = outer_package_id) AS buying_package,
       (SELECT name FROM code_names WHERE list_name = 'supplier' AND lookup_id = supplier_id) AS supplier_name,
       read_integer(lead_time_days) AS lead_time_days, read_integer(quantity_per_outer) AS quantity_per_outer,
       read_flag(is_chiller_stock) IS TRUE AS is_chiller_stock, read_text(barcode) AS barcode,
       read_rate(tax_rate) AS tax_rate, read_money(unit_price) AS unit_price,
       read_money(recommended_retail_price) AS recommended_retail_price,
       read_rate(typical_weight_per_unit) AS typical_weight_per_unit
FROM stock_items
UNION ALL BY NAME
SELECT -1 AS stock_item_key, 'Unknown' AS stock_item_name, 'Unknown' AS selling_package, 'Unknown' AS buying_package,
       'Unknown' AS supplier_name, 'N/A' AS color_name, 'N/A' AS brand, 'N/A' AS size, false AS is_chiller_stock
