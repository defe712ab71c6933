SELECT drop_id, line_no,
       read_id(field[1]) AS customer_transaction_id, read_id(field[2]) AS customer_id,
       read_id(field[3]) AS transaction_type_id, read_id(field[4]) AS invoice_id,
       read_id(field[5]) AS payment_method_id, read_day(field[6]) AS transaction_date,
       read_money(field[7]) AS amount_excluding_tax, read_money(field[8]) AS tax_amount,
       read_money(field[9]) AS transaction_amount, read_money(field[10]) AS outstanding_balance,
       read_day(field[11]) AS finalization_date, read_flag(field[12]) AS is_finalized
FROM file_records
WHERE folder = 'base' AND table_name = 'customer_transactions'
