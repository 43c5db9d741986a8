WITH days AS (
    SELECT DISTINCT user_id, activity_date,
           activity_date - dense_rank() OVER (PARTITION BY user_id ORDER BY activity_date)::INTEGER
               AS streak
    FROM activity_history
), streaks AS (
    SELECT user_id, max(length) AS longest_streak
    FROM (SELECT user_id, count(*) AS length FROM days GROUP BY user_id, streak)
    GROUP BY user_id
), devices AS (
    SELECT user_id, device AS main_device FROM activity_history GROUP BY user_id, device
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device) = 1
), regions AS (
    SELECT user_id, region AS main_region FROM activity_history GROUP BY user_id, region
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, region) = 1
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(DISTINCT activity_date) AS active_days, longest_streak,
       count(*) FILTER (event_type = 'play') AS plays,
       coalesce(sum(watch_time) FILTER (event_type = 'play'), 0) AS play_seconds,
       count(DISTINCT content_id) FILTER (event_type = 'play') AS titles_played,
       main_device, main_region
FROM activity_history
JOIN streaks USING (user_id) JOIN devices USING (user_id) JOIN regions USING (user_id)
GROUP BY user_id, longest_streak, main_device, main_region
