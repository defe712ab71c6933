SELECT list_name, lookup_id, read_text(lookup_name) AS name FROM lookups
