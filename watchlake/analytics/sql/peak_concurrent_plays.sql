WITH plays AS (
    SELECT region, activity_date, event_ts, epoch(event_ts) AS starts,
           epoch(event_ts) + ceil(watch_time) AS ends
    FROM activity_history
    WHERE event_type = 'play' AND isfinite(watch_time) AND watch_time > 0
), loads AS (
    SELECT *,
           (SELECT count(*) FROM plays AS other
            WHERE other.region = plays.region
              AND other.starts <= plays.starts AND plays.starts < other.ends) AS running
    FROM plays
)
SELECT region, activity_date, count(*) AS plays, max(running) AS peak_concurrent,
       first(event_ts ORDER BY running DESC, event_ts) AS peak_ts
FROM loads
GROUP BY region, activity_date
