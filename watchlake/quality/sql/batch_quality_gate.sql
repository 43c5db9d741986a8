WITH source AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_type, timestamp, device, region, watch_time, content_id
        ORDER BY _ingestion_ts
    ) AS delivery
    FROM activity_bronze
), batches AS (
    SELECT _ingestion_ts AS ingestion_ts,
           count(*) AS row_count,
           count(*) FILTER (coalesce(watch_time, '') = '') AS missing_watch_time,
           count(*) FILTER (coalesce(device, '') = '') AS missing_device,
           count(*) FILTER (coalesce(region, '') = '') AS missing_region,
           count(*) FILTER (seconds < 0) AS negative_rows,
           count(*) FILTER (event_ts IS NULL) AS unreadable_rows,
           count(*) FILTER (delivery > 1) AS duplicate_rows
    FROM ({{plans/read_values}})
    GROUP BY _ingestion_ts
)
SELECT *,
       missing_watch_time <= 0.06 * row_count AND missing_device <= 0.03 * row_count
       AND missing_region <= 0.015 * row_count AND negative_rows <= 0.015 * row_count
       AND unreadable_rows <= 0.01 * row_count AND duplicate_rows <= 0.03 * row_count AS passed
FROM batches
