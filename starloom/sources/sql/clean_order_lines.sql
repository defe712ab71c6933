SELECT * EXCLUDE (copies) FROM distinct_order_lines
