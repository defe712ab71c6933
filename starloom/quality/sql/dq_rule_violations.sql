SELECT check_name, row_id, table_name, copies FROM rule_outcomes WHERE is_broken
