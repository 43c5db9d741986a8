WITH spread AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTES, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM activity_history
)
SELECT region, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS events,
       count(*) FILTER (event_type = 'play') AS plays,
       coalesce(sum(watch_time) FILTER (event_type = 'play'), 0) AS play_seconds
FROM spread
GROUP BY region, window_start
