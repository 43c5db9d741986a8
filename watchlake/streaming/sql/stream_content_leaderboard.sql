SELECT row_number() OVER (ORDER BY total_watch_time DESC, content_id NULLS LAST)::INTEGER AS place,
       content_id, total_watch_time, play_count
FROM ({{plans/gold_watch_time_per_content}})
QUALIFY place <= 10
ORDER BY place
