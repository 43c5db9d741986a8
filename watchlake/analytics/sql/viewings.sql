-- Fragment: who has played what.
SELECT DISTINCT user_id, content_id
FROM activity_history
WHERE event_type = 'play' AND user_id IS NOT NULL AND content_id IS NOT NULL
