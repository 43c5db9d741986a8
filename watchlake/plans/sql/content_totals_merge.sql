WITH archive AS (FROM activity_bronze),
     silver AS (
         SELECT *, _ingestion_ts > ({{plans/high_water_mark}}) AS is_new
         FROM ({{plans/clean_events}})
     )
SELECT content_id, sum(watch_time) AS total_watch_time, avg(watch_time) AS avg_watch_time,
       count(*) AS play_count, count(DISTINCT user_id) AS unique_viewers,
       count(*) FILTER (is_new) AS added_plays,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (NOT is_new) AS added_viewers
FROM silver
WHERE event_type = 'play'
GROUP BY content_id
