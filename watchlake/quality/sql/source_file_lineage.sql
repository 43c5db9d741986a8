WITH source AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, event_type, timestamp, device, region, watch_time, content_id
        ORDER BY _ingestion_ts, _source_file
    ) = 1 AS is_first
    FROM activity_bronze
)
SELECT _source_file AS source_file,
       count(*) AS row_count,
       count(*) FILTER (is_first) AS first_rows,
       count(*) FILTER (is_first AND kept) AS silver_rows,
       min(event_ts::DATE) FILTER (is_first AND kept) AS first_date,
       max(event_ts::DATE) FILTER (is_first AND kept) AS last_date,
       count(DISTINCT event_ts::DATE) FILTER (is_first AND kept) AS dates_touched,
       NOT bool_or(is_first) AS redelivered
FROM ({{plans/read_values}})
GROUP BY _source_file
