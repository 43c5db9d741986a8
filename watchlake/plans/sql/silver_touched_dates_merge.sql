WITH archive AS (FROM activity_bronze),
     source AS ({{plans/incremental_load}}),
     touched AS (SELECT event_ts::DATE FROM ({{plans/read_values}}) WHERE kept)
SELECT activity_date,
       count(*) FILTER (_ingestion_ts <= ({{plans/high_water_mark}})) AS rows_before,
       count(*) AS rows_after,
       count(DISTINCT user_id) AS users_after,
       sum(watch_time) AS watch_time_after,
       activity_date IN (FROM touched) AS touched
FROM ({{plans/clean_events}})
GROUP BY activity_date
