SELECT region, date_trunc('week', activity_date)::DATE AS week_start,
       sum(unique_users)::BIGINT AS weekly_users, sum(total_events)::BIGINT AS weekly_events,
       round(sum(total_watch_time) / 3600, 2) AS watch_hours
FROM ({{plans/gold_region_engagement}})
GROUP BY region, week_start
ORDER BY week_start, region
