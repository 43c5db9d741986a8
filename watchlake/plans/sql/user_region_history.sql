WITH days AS (
    SELECT user_id, activity_date, region
    FROM ({{plans/silver_build}})
    WHERE user_id IS NOT NULL AND region != 'unknown'
    GROUP BY user_id, activity_date, region
    QUALIFY row_number() OVER (
        PARTITION BY user_id, activity_date ORDER BY count(*) DESC, region
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY activity_date)
              - row_number() OVER (PARTITION BY user_id, region ORDER BY activity_date) AS island
    FROM days
), runs AS (
    SELECT user_id, region, min(activity_date) AS valid_from, count(*) AS active_days
    FROM islands GROUP BY user_id, region, island
)
SELECT user_id, (row_number() OVER by_date)::INTEGER AS version, region, valid_from,
       lead(valid_from) OVER by_date AS valid_to, active_days
FROM runs
WINDOW by_date AS (PARTITION BY user_id ORDER BY valid_from)
