WITH source AS (FROM activity_bronze)
SELECT user_id, event_type, timestamp, device, region, watch_time, content_id, event_ts,
       seconds AS watch_seconds
FROM ({{plans/read_values}})
