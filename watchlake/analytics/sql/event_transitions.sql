WITH steps AS (
    SELECT lag(event_type) OVER own AS from_type, event_type AS to_type,
           date_diff('second', lag(event_ts) OVER own, event_ts) AS gap
    FROM activity_history
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY event_ts, event_type)
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(gap) AS avg_gap_sec
FROM steps
WHERE gap <= 1800
GROUP BY from_type, to_type
