WITH archive AS (FROM activity_bronze)
SELECT (SELECT count(*) FROM archive) AS bronze_rows,
       (SELECT count(*) FROM archive) - count(*) AS duplicate_rows,
       count(*) FILTER (event_ts IS NULL) AS unparseable_rows,
       count(*) FILTER (event_ts IS NOT NULL AND seconds < 0) AS negative_rows,
       count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (kept AND coalesce(device, '') = '') AS filled_device,
       count(*) FILTER (kept AND coalesce(region, '') = '') AS filled_region,
       count(*) FILTER (kept AND seconds IS NULL) AS filled_watch_time
FROM ({{plans/first_deliveries}})
