-- Fragment: the events of known users with the number of their session.
WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS gap
    FROM activity_history
    WHERE user_id IS NOT NULL
)
SELECT *,
       count(*) FILTER (gap IS NULL OR gap > INTERVAL 1800 SECONDS)
           OVER (PARTITION BY user_id ORDER BY event_ts) AS session_no
FROM gaps
