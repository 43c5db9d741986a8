WITH tallies AS (
    SELECT column_name, value, count(*) AS copies
    FROM activity_bronze UNPIVOT INCLUDE NULLS (
        value FOR column_name
        IN (user_id, event_type, "timestamp", device, region, watch_time, content_id)
    )
    GROUP BY column_name, value
), fields AS (
    SELECT unnest(
        ['user_id', 'event_type', 'timestamp', 'device', 'region', 'watch_time', 'content_id']
    ) AS column_name
)
SELECT column_name,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(copies) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       coalesce(sum(copies) FILTER (value != trim(value, ' ')), 0)::BIGINT AS padded_rows,
       count(value) AS distinct_values,
       max(length(value))::INTEGER AS max_length,
       first(value ORDER BY copies DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(copies) FILTER (value IS NOT NULL) AS top_rows
FROM fields LEFT JOIN tallies USING (column_name)
GROUP BY column_name
