SELECT user_id, content_id, play.event_ts AS play_ts, response.event_type AS reaction,
       response.event_ts AS reaction_ts
FROM activity_history AS play JOIN activity_history AS response USING (user_id, content_id)
WHERE play.event_type = 'play' AND response.event_type IN ('like', 'share', 'comment')
  AND response.event_ts BETWEEN play.event_ts AND play.event_ts + INTERVAL 1800 SECONDS
