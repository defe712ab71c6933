WITH pairs AS (
    SELECT day.effective_date, known.customer_id,
           (SELECT max(s.effective_date) FROM customer_staging s
            WHERE s.customer_id = known.customer_id AND s.effective_date < day.effective_date) AS seen_on
    FROM (SELECT DISTINCT effective_date FROM customer_extracts) day
    JOIN (SELECT customer_id, min(effective_date) AS since FROM customer_extracts GROUP BY ALL) known
      ON known.since <= day.effective_date
    WHERE day.effective_date > (SELECT min(effective_date) FROM customer_extracts)
), packed AS (
    SELECT customer_id, effective_date, scd_hash, row(*COLUMNS(* EXCLUDE (effective_date)))::VARCHAR AS everything
    FROM customer_staging
)
SELECT p.effective_date, p.customer_id,
       CASE WHEN earlier.customer_id IS NULL THEN 'new' WHEN later.customer_id IS NULL THEN 'absent'
            WHEN earlier.scd_hash <> later.scd_hash THEN 'type_2' ELSE 'type_1' END AS change_type,
       earlier.scd_hash AS old_hash, later.scd_hash AS new_hash
FROM pairs p
LEFT JOIN packed earlier ON earlier.customer_id = p.customer_id AND earlier.effective_date = p.seen_on
LEFT JOIN packed later ON later.customer_id = p.customer_id AND later.effective_date = p.effective_date
WHERE earlier.everything IS DISTINCT FROM later.everything
