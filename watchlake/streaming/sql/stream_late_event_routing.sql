WITH source AS (SELECT *, try_cast(_ingestion_ts AS TIMESTAMP) AS arrived FROM activity_bronze)
SELECT _ingestion_ts AS ingestion_ts,
       CASE WHEN arrived IS NULL OR event_ts IS NULL THEN 'unreadable'
            WHEN arrived < event_ts THEN 'future'
            WHEN arrived > event_ts + INTERVAL 72 HOURS THEN 'late'
            ELSE 'on_time' END AS route,
       count(*) AS row_count,
       min(event_ts) FILTER (arrived IS NOT NULL) AS oldest_ts,
       max(event_ts) FILTER (arrived IS NOT NULL) AS newest_ts
FROM ({{plans/read_values}})
GROUP BY ingestion_ts, route
