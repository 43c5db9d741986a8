WITH usage AS (
    SELECT *, count(*) OVER (PARTITION BY device) AS users
    FROM (SELECT DISTINCT user_id, device FROM activity_history WHERE user_id IS NOT NULL)
)
SELECT a.device AS device_a, b.device AS device_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM usage AS a JOIN usage AS b ON a.user_id = b.user_id AND a.device < b.device
GROUP BY a.device, b.device, a.users, b.users
