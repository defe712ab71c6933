WITH chosen AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS place, count(*) OVER () AS candidates
    FROM (SELECT DISTINCT * FROM customer_extracts)
    WHERE effective_date = (SELECT min(effective_date) FROM customer_extracts)
      AND customer_id IN (SELECT customer_id FROM customers_spanning_cutoff)
), categories AS (
    SELECT lookup_id AS id FROM lookups WHERE list_name = 'customer_category'
)
SELECT customer_id,
       CASE WHEN place <= 6 THEN 'customer_category_id' WHEN place <= 9 THEN 'buying_group_id'
            WHEN place <= 12 THEN 'delivery_city_id' ELSE 'phone_number' END AS column_name,
       CASE WHEN place <= 6 THEN customer_category_id::VARCHAR WHEN place <= 9 THEN buying_group_id::VARCHAR
            WHEN place <= 12 THEN delivery_city_id::VARCHAR ELSE phone_number END AS old_value,
       CASE WHEN place <= 6 THEN coalesce((SELECT min(id) FROM categories WHERE id > customer_category_id),
                                          (SELECT min(id) FROM categories))::VARCHAR
            WHEN place <= 9 THEN if(buying_group_id = 1, '2', '1')
            WHEN place <= 12 THEN coalesce((SELECT min(city_id) FROM cities WHERE city_id > delivery_city_id),
                                           (SELECT min(city_id) FROM cities))::VARCHAR
            ELSE '(415) 555-0100' END AS new_value,
       if(place <= 12, 'Type 2', 'Type 1') AS scd_type
FROM chosen
WHERE place <= 14 AND candidates >= 14
