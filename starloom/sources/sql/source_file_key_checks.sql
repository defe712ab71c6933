WITH keys AS (
    SELECT table_name, read_id(field[1]) AS id, count(*) AS n FROM file_records WHERE folder = 'base' GROUP BY ALL
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS rows_loaded,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (n > 1) AS repeated_keys,
       if(null_keys = 0 AND repeated_keys = 0, 'PASS', 'FAIL') AS status
FROM expected_files LEFT JOIN keys USING (table_name)
GROUP BY table_name
