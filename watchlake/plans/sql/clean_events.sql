-- Fragment: the clean events of `archive`, each with the batch that first delivered it.
SELECT user_id,
       event_type,
       coalesce(nullif(device, ''), 'unknown') AS device,
       coalesce(nullif(region, ''), 'unknown') AS region,
       coalesce(seconds, 0) AS watch_time,
       content_id,
       hour(event_ts)::INTEGER AS hour,
       (dayofweek(event_ts) + 1)::INTEGER AS day_of_week,
       dayname(event_ts) AS day_name,
       dayofweek(event_ts) IN (0, 6) AS is_weekend,
       event_ts,
       event_ts::DATE AS activity_date,
       _ingestion_ts
FROM ({{plans/first_deliveries}})
WHERE kept
