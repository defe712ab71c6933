SELECT drop_id, line_no,
       read_id(field[1]) AS stock_item_transaction_id, read_id(field[2]) AS stock_item_id,
       read_id(field[3]) AS transaction_type_id, read_id(field[4]) AS customer_id, read_id(field[5]) AS invoice_id,
       read_id(field[6]) AS supplier_id, read_id(field[7]) AS purchase_order_id,
       read_moment(field[8]) AS transaction_occurred_when, read_integer(field[9]) AS quantity
FROM file_records
WHERE folder = 'base' AND table_name = 'stock_item_transactions'
