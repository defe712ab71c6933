SELECT check_name, table_name, 'WARNING' AS severity,
       coalesce(sum(copies) FILTER (is_broken), 0)::BIGINT AS failed_rows,
       status_of(severity, failed_rows) AS status
FROM rule_outcomes
GROUP BY check_name, table_name
