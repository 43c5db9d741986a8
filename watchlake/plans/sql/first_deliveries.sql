-- Fragment: the distinct records of `archive`, read, with their copies and earliest lineage.
WITH source AS (
    SELECT *, count(*) OVER same_record AS copies
    FROM archive
    WINDOW same_record AS (
        PARTITION BY user_id, event_type, timestamp, device, region, watch_time, content_id
    )
    QUALIFY row_number() OVER (same_record ORDER BY _ingestion_ts, _source_file) = 1
)
{{plans/read_values}}
