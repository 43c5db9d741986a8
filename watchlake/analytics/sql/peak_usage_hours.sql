SELECT hour, count(*) AS events, count(DISTINCT user_id) AS users
FROM activity_history
GROUP BY hour
ORDER BY hour
