SELECT run_id, run_timestamp, layer, rows_processed, status,
       coalesce(round(try_cast(duration_sec::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, duration_sec)
           AS duration_sec
FROM run_log
ORDER BY run_timestamp DESC NULLS FIRST, run_id DESC
LIMIT 20
