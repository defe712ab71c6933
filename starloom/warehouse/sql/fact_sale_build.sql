SELECT * EXCLUDE (last_change_id) FROM sale_rows WHERE last_change_id IS NULL
