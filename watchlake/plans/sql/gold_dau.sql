SELECT activity_date, count(DISTINCT user_id) AS unique_users, count(*) AS total_events
FROM activity_history
GROUP BY activity_date
ORDER BY activity_date
