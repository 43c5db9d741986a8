WITH archive AS (FROM activity_bronze),
     silver AS ({{plans/clean_events}}),
     totals AS (
         SELECT batch.activity_date, batch._ingestion_ts AS ingestion_ts, count(*) AS total_events,
                count(DISTINCT known.user_id) AS unique_users
         FROM (SELECT DISTINCT activity_date, _ingestion_ts FROM silver) AS batch
         JOIN silver AS known
           ON known.activity_date = batch.activity_date
          AND known._ingestion_ts <= batch._ingestion_ts
         GROUP BY ALL
     )
SELECT activity_date, ingestion_ts,
       total_events - lag(total_events, 1, 0) OVER batches AS added_events,
       unique_users - lag(unique_users, 1, 0) OVER batches AS added_users,
       total_events, unique_users
FROM totals
WINDOW batches AS (PARTITION BY activity_date ORDER BY ingestion_ts)
