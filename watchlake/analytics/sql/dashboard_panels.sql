SELECT 'dau_trend' AS panel, activity_date, NULL::VARCHAR AS label,
       count(DISTINCT user_id)::DOUBLE AS amount
FROM activity_history GROUP BY activity_date
UNION ALL
SELECT 'region_activity', activity_date, region, count(*)
FROM activity_history GROUP BY activity_date, region
UNION ALL
SELECT 'device_usage', NULL, device, count(*) FROM activity_history GROUP BY device
UNION ALL
(SELECT 'top_content', NULL, content_id, sum(watch_time) AS seconds
 FROM activity_history WHERE event_type = 'play' GROUP BY content_id
 ORDER BY seconds DESC, content_id NULLS LAST LIMIT 10)
