SELECT content_id, sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_viewers
FROM activity_history
WHERE event_type = 'play'
GROUP BY content_id
ORDER BY total_watch_time DESC, content_id NULLS FIRST
