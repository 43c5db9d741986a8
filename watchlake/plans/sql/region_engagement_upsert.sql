WITH archive AS (FROM activity_bronze),
     silver AS (
         SELECT *, _ingestion_ts > ({{plans/high_water_mark}}) AS is_new
         FROM ({{plans/clean_events}})
     )
SELECT activity_date, region, count(DISTINCT user_id) AS unique_users, count(*) AS total_events,
       sum(watch_time) AS total_watch_time,
       CASE WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM silver
GROUP BY activity_date, region
