WITH viewers AS (
    SELECT user_id, count(*) AS plays, sum(watch_time) AS seconds
    FROM activity_history
    WHERE event_type = 'play' AND user_id IS NOT NULL AND isfinite(watch_time)
    GROUP BY user_id
), placed AS (
    SELECT *,
           10 * (row_number() OVER (ORDER BY round(seconds, 2) DESC, user_id) - 1)
           // count(*) OVER () + 1 AS decile
    FROM viewers
), deciles AS (
    SELECT decile::INTEGER AS decile, count(*) AS users, sum(plays)::BIGINT AS plays,
           sum(seconds) AS watch_seconds
    FROM placed
    GROUP BY decile
)
SELECT *,
       watch_seconds / nullif(sum(watch_seconds) OVER (), 0) AS watch_share,
       sum(watch_seconds) OVER (ORDER BY decile) / nullif(sum(watch_seconds) OVER (), 0)
           AS cumulative_share
FROM deciles
