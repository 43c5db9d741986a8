SELECT activity_date, region, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       sum(watch_time) AS total_watch_time
FROM activity_history
GROUP BY activity_date, region
ORDER BY activity_date, region
