SELECT 'olap' AS stage, *, bool_and(status <> 'FAIL') OVER () AS gate_open
FROM (
    SELECT * FROM dq_dimensions
    UNION ALL SELECT * EXCLUDE (fact_value, source_value) FROM dq_fact_reconciliation
    UNION ALL SELECT * FROM dq_unknown_members
)
