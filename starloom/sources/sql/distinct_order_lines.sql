SELECT * REPLACE (
    read_text(description) AS description,
    read_integer(quantity) AS quantity,
    read_money(unit_price) AS unit_price,
    read_rate(tax_rate) AS tax_rate,
    read_integer(picked_quantity) AS picked_quantity,
    read_moment(picking_completed_when) AS picking_completed_when)
FROM (SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL)
