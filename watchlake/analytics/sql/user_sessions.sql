SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS events, count(DISTINCT device) AS devices,
       count(*) FILTER (event_type = 'play') AS plays,
       coalesce(sum(watch_time) FILTER (event_type = 'play'), 0) AS play_seconds,
       count(DISTINCT content_id) FILTER (event_type = 'play') AS titles
FROM ({{analytics/numbered_sessions}})
GROUP BY user_id, session_no
