WITH weekly AS (
    SELECT region, date_trunc('week', activity_date)::DATE AS week_start, content_id,
           count(*) AS plays
    FROM activity_history
    WHERE event_type = 'play' AND content_id IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT weekly.*, coalesce(earlier.plays, 0) AS previous_plays,
           weekly.plays - previous_plays AS gain
    FROM weekly LEFT JOIN weekly AS earlier
      ON earlier.region = weekly.region AND earlier.content_id = weekly.content_id
     AND earlier.week_start = weekly.week_start - 7
)
SELECT region, week_start,
       row_number() OVER (PARTITION BY region, week_start ORDER BY gain DESC, content_id)::INTEGER
           AS place,
       content_id, plays, previous_plays, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
