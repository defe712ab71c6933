SELECT * REPLACE (
    read_integer(quantity) AS quantity,
    read_money(unit_price) AS unit_price,
    read_rate(tax_rate) AS tax_rate,
    read_money(tax_amount) AS tax_amount,
    read_money(line_profit) AS line_profit,
    read_money(extended_price) AS extended_price)
FROM (SELECT DISTINCT * FROM invoice_line_changes)
