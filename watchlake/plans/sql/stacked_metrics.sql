-- Fragment: the four metrics of `silver` as one long table.
SELECT 'dau' AS dataset, activity_date, NULL::VARCHAR AS label, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, NULL::DOUBLE AS total_watch_time,
       NULL::DOUBLE AS avg_watch_time
FROM silver GROUP BY activity_date
UNION ALL
SELECT 'region_engagement', activity_date, region, count(*), count(DISTINCT user_id),
       sum(watch_time), NULL
FROM silver GROUP BY activity_date, region
UNION ALL
SELECT 'device_distribution', NULL, device, count(*), count(DISTINCT user_id),
       sum(watch_time), avg(watch_time)
FROM silver GROUP BY device
UNION ALL
SELECT 'watch_time_per_content', NULL, content_id, count(*), count(DISTINCT user_id),
       sum(watch_time), avg(watch_time)
FROM silver WHERE event_type = 'play' GROUP BY content_id
