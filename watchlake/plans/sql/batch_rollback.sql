WITH with_batch AS (
    WITH archive AS (FROM activity_bronze)
    SELECT activity_date, count(*) AS events, count(DISTINCT user_id) AS users
    FROM ({{plans/clean_events}}) GROUP BY activity_date
), without_batch AS (
    WITH archive AS (
        FROM activity_bronze WHERE _ingestion_ts < (SELECT max(_ingestion_ts) FROM activity_bronze)
    )
    SELECT activity_date, count(*) AS events, count(DISTINCT user_id) AS users
    FROM ({{plans/clean_events}}) GROUP BY activity_date
)
SELECT activity_date,
       with_batch.events AS rows_before, coalesce(without_batch.events, 0) AS rows_after,
       with_batch.users AS users_before, coalesce(without_batch.users, 0) AS users_after
FROM with_batch LEFT JOIN without_batch USING (activity_date)
