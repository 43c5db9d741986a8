WITH as_delivered AS (
    WITH archive AS (FROM activity_bronze)
    SELECT activity_date, count(*) AS events FROM ({{plans/clean_events}}) GROUP BY activity_date
), repaired AS (
    WITH archive AS (
        SELECT * REPLACE (
            regexp_replace(regexp_replace(trim(timestamp, ' '), 'Z$', ''), '\.[0-9]+$', '')
            AS timestamp
        )
        FROM activity_bronze
    )
    SELECT activity_date, count(*) AS events, count(DISTINCT user_id) AS users,
           sum(watch_time) AS seconds
    FROM ({{plans/clean_events}}) GROUP BY activity_date
)
SELECT activity_date, coalesce(as_delivered.events, 0) AS rows_before,
       repaired.events AS rows_after, users AS users_after, seconds AS watch_time_after
FROM repaired LEFT JOIN as_delivered USING (activity_date)
