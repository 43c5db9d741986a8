WITH devices AS (
    SELECT *, sum(total_events) OVER () AS all_events FROM ({{plans/gold_device_distribution}})
)
SELECT device, total_events, unique_users,
       (20000 * total_events + all_events) // (2 * all_events) / 100 AS event_pct,
       round(avg_watch_time, 2) AS avg_watch_sec
FROM devices
ORDER BY total_events DESC, device
