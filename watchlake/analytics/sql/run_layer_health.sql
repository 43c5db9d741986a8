WITH runs AS (
    SELECT *, status = 'success' AND isfinite(duration_sec) AND duration_sec > 0 AS timed
    FROM run_log
)
SELECT layer, date_trunc('week', run_timestamp)::DATE AS week_start, count(*) AS runs,
       count(*) FILTER (status = 'failed') AS failed_runs,
       median(duration_sec) FILTER (timed) AS median_duration_sec,
       sum(rows_processed) FILTER (timed)
       / sum(duration_sec) FILTER (timed AND rows_processed IS NOT NULL) AS rows_per_sec
FROM runs
GROUP BY layer, week_start
