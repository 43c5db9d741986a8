WITH days AS (SELECT DISTINCT activity_date FROM activity_history),
     visits AS (SELECT DISTINCT user_id, activity_date AS seen FROM activity_history)
SELECT activity_date,
       count(DISTINCT user_id) FILTER (seen = activity_date) AS dau,
       count(DISTINCT user_id) FILTER (seen > activity_date - 7) AS wau,
       count(DISTINCT user_id) AS mau,
       dau / nullif(mau, 0) AS stickiness
FROM days JOIN visits ON seen BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
