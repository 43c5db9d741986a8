SELECT user_id, event_type, timestamp, device, region, watch_time, content_id, count(*) AS copies
FROM activity_bronze
GROUP BY ALL
