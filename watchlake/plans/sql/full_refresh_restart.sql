WITH archive AS ({{plans/bronze_ingest}}),
     silver AS ({{plans/clean_events}})
SELECT 1 AS attempt, 'bronze' AS layer, 'success' AS status, count(*) AS rows_processed FROM archive
UNION ALL SELECT 1, 'silver', 'failed', NULL
UNION ALL SELECT 2, 'silver', 'success', count(*) FROM silver
UNION ALL SELECT 2, 'gold', 'success', count(*) FROM ({{plans/stacked_metrics}})
UNION ALL SELECT 2, 'warehouse', 'success', count(*) FROM ({{plans/loadable_metrics}})
