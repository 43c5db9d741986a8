SELECT user_id, event_type, device, region, watch_time, content_id, event_ts, count(*) AS copies
FROM ({{plans/silver_build}})
GROUP BY ALL
HAVING count(*) > 1
