WITH source AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_type, timestamp, device, region, watch_time, content_id
        ORDER BY _ingestion_ts, _source_file
    ) AS delivery
    FROM activity_bronze
)
SELECT * EXCLUDE (delivery, event_ts, seconds, kept),
       CASE WHEN delivery > 1 THEN 'duplicate'
            WHEN event_ts IS NULL THEN 'bad_timestamp'
            ELSE 'negative_watch_time' END AS reason
FROM ({{plans/read_values}})
WHERE delivery > 1 OR NOT kept
