-- Fragment: the weeks in which each user was active.
SELECT DISTINCT user_id, date_trunc('week', activity_date)::DATE AS week_start
FROM activity_history
WHERE user_id IS NOT NULL
