SELECT 'oltp' AS stage, *, bool_and(status <> 'FAIL') OVER () AS gate_open
FROM (SELECT * FROM dq_primary_keys UNION ALL SELECT * FROM dq_foreign_keys UNION ALL SELECT * FROM dq_business_rules)
