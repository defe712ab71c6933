SELECT * REPLACE (
    read_day(order_date) AS order_date,
    read_day(expected_delivery_date) AS expected_delivery_date,
    read_moment(picking_completed_when) AS picking_completed_when)
FROM (SELECT *, count(*) AS copies FROM sales_orders GROUP BY ALL)
