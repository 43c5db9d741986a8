WITH archive AS ({{plans/bronze_ingest}}),
     silver AS ({{plans/clean_events}})
FROM ({{plans/stacked_metrics}})
UNION ALL BY NAME
SELECT 'bronze' AS dataset, count(*) AS total_events FROM archive
UNION ALL BY NAME
SELECT 'silver' AS dataset, count(*) AS total_events FROM silver
