WITH source AS (FROM activity_bronze),
     classified AS (
         SELECT _ingestion_ts AS ingestion_ts, event_ts,
                CASE WHEN event_ts IS NULL THEN 'unreadable'
                     WHEN timestamp[3] = '/' THEN 'day_first'
                     WHEN timestamp[3] = '-' THEN 'month_first'
                     WHEN timestamp[11] = 'T' THEN 'iso'
                     ELSE 'standard' END AS ts_format
         FROM ({{plans/read_values}})
     )
SELECT ingestion_ts, ts_format, count(*) AS row_count, min(event_ts) AS earliest_ts,
       max(event_ts) AS latest_ts,
       count(*) FILTER (
           ts_format IN ('day_first', 'month_first')
           AND day(event_ts) <= 12 AND day(event_ts) != month(event_ts)
       ) AS ambiguous_rows
FROM classified
GROUP BY ingestion_ts, ts_format
