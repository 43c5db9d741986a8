WITH rates AS (
    SELECT user_id, event_ts,
           count(*) OVER (
               PARTITION BY user_id ORDER BY event_ts
               RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
           ) AS rate
    FROM activity_history
    WHERE user_id IS NOT NULL
)
SELECT user_id, max(rate) AS peak_events,
       first(event_ts ORDER BY rate DESC, event_ts) AS peak_start, count(*) AS total_events
FROM rates
GROUP BY user_id
HAVING max(rate) >= 30
