SELECT week_start, region, device, count(DISTINCT user_id) AS unique_users,
       count(*) AS total_events, sum(watch_time) AS total_watch_time
FROM (SELECT *, date_trunc('week', activity_date)::DATE AS week_start FROM activity_history)
GROUP BY CUBE (week_start, region, device)
HAVING count(*) > 0
