SELECT batch_id, mark_before, greatest(mark_before, max(modified_when)) AS mark_after,
       count(*) FILTER ((modified_when <= mark_before) IS NOT TRUE) AS new_changes,
       count(*) FILTER (modified_when <= mark_before) AS late_changes
FROM (
    SELECT *, (SELECT max(e.modified_when) FROM distinct_changes e WHERE e.batch_id < c.batch_id) AS mark_before
    FROM distinct_changes c
)
GROUP BY batch_id, mark_before
