SELECT check_name, l.table_name, parent_table, l.id AS missing_id, count(*) AS referring_rows
FROM source_links l ANTI JOIN source_keys k ON k.table_name = l.parent_table AND k.id = l.id
WHERE l.id IS NOT NULL
GROUP BY ALL
