WITH titles AS (
    SELECT content_id,
           count(*) FILTER (watch_time = 0) AS zero_plays,
           count(*) FILTER (watch_time > 0) AS timed_plays,
           list(watch_time ORDER BY watch_time) FILTER (watch_time > 0) AS times
    FROM activity_history
    WHERE event_type = 'play'
    GROUP BY content_id
)
SELECT content_id, zero_plays, timed_plays,
       times[(50 * timed_plays + 99) // 100] AS p50,
       times[(90 * timed_plays + 99) // 100] AS p90,
       times[(99 * timed_plays + 99) // 100] AS p99
FROM titles
