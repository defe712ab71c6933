-- The whole fact is worked out afresh for each batch.
WITH accepted AS (
    SELECT c.* FROM distinct_changes c JOIN dq_batch_thresholds q USING (batch_id) WHERE q.status <> 'FAIL'
), states AS (
    SELECT b.batch_id, s.change_type, s.extended_price
    FROM dq_batch_thresholds b
    JOIN (SELECT * FROM accepted UNION ALL BY NAME SELECT * FROM distinct_invoice_lines) s
      ON coalesce(s.batch_id, (SELECT min(batch_id) FROM invoice_line_changes)) <= b.batch_id
    QUALIFY row_number() OVER (
        PARTITION BY b.batch_id, s.invoice_line_id ORDER BY s.modified_when DESC NULLS LAST, s.change_id DESC) = 1
)
SELECT b.batch_id, if(b.status = 'FAIL', 'held', 'merged') AS outcome,
       (SELECT count(*) FROM distinct_changes c WHERE c.batch_id = b.batch_id) AS changes,
       count(s.batch_id) AS fact_rows, sum(s.extended_price) AS sales_including_tax
FROM dq_batch_thresholds b LEFT JOIN states s ON s.batch_id = b.batch_id AND s.change_type IS DISTINCT FROM 'D'
GROUP BY b.batch_id, b.status
