SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS events,
       sum(watch_time) AS total_watch_time
FROM ({{analytics/numbered_sessions}})
GROUP BY user_id, session_no
