SELECT device, count(*) AS total_events, count(DISTINCT user_id) AS unique_users,
       sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time
FROM activity_history
GROUP BY device
ORDER BY total_events DESC, device
