SELECT content_id, round(total_watch_time / 3600, 2) AS watch_hours, play_count, unique_viewers,
       round(avg_watch_time, 2) AS avg_seconds
FROM ({{plans/gold_watch_time_per_content}})
ORDER BY total_watch_time DESC, content_id NULLS LAST
LIMIT 10
