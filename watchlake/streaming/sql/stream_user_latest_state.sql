SELECT user_id, count(*) OVER own AS events, min(event_ts) OVER own AS first_ts,
       event_ts AS last_ts, event_type AS last_event_type, device AS last_device,
       region AS last_region
FROM activity_history
WHERE user_id IS NOT NULL
WINDOW own AS (PARTITION BY user_id)
QUALIFY row_number() OVER (
    own ORDER BY event_ts DESC, event_type DESC NULLS LAST, device DESC, region DESC
) = 1
