SELECT batch_id, count(*) AS changes, max(landed_at) AS landed_at, avg(latency) AS avg_latency_seconds,
       median(latency) AS median_latency_seconds, max(latency) AS max_latency_seconds,
       count(*) FILTER (latency > 7200) AS over_two_hours,
       (epoch_us(max(landed_at)) - epoch_us(max(modified_when))) / 1e6 AS staleness_seconds
FROM (SELECT *, (epoch_us(landed_at) - epoch_us(modified_when)) / 1e6 AS latency FROM distinct_changes)
GROUP BY batch_id
