SELECT check_name, l.table_name, 'CRITICAL' AS severity, count(l.id) AS failed_rows,
       status_of(severity, failed_rows) AS status
FROM source_links l ANTI JOIN source_keys k ON k.table_name = l.parent_table AND k.id = l.id
GROUP BY 1, 2
