SELECT is_weekend, count(*) AS events, avg(watch_time) AS avg_watch
FROM activity_history
GROUP BY is_weekend
