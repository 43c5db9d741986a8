-- Fragment: how often a play of one title was next followed by a play of another.
WITH steps AS (
    SELECT lag(content_id) OVER (PARTITION BY user_id ORDER BY event_ts, content_id) AS source,
           content_id AS target
    FROM activity_history
    WHERE event_type = 'play' AND user_id IS NOT NULL AND content_id IS NOT NULL
)
SELECT source, target, count(*) AS weight FROM steps WHERE source != target GROUP BY source, target
