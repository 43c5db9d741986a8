WITH credited AS (
    SELECT user_id, content_id, event_ts AS play_ts,
           (SELECT max(search.event_ts) FROM activity_history AS search
            WHERE search.event_type = 'search' AND search.user_id = play.user_id
              AND search.event_ts BETWEEN play.event_ts - INTERVAL 1800 SECONDS AND play.event_ts
           ) AS search_ts
    FROM activity_history AS play
    WHERE event_type = 'play'
)
SELECT *, date_diff('second', search_ts, play_ts) AS wait_sec FROM credited
