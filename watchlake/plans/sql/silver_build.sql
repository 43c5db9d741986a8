WITH archive AS (FROM activity_bronze)
SELECT * EXCLUDE (_ingestion_ts) FROM ({{plans/clean_events}})
