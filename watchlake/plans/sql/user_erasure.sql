WITH archive AS (
    FROM activity_bronze
    QUALIFY user_id IS NULL OR '2025-04-02' <= max(_ingestion_ts) OVER (
        PARTITION BY translate(trim(user_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                               'abcdefghijklmnopqrstuvwxyz')
    )
), silver AS ({{plans/clean_events}})
FROM ({{plans/stacked_metrics}})
UNION ALL BY NAME
SELECT 'bronze' AS dataset, count(*) AS total_events FROM archive
UNION ALL BY NAME
SELECT 'silver' AS dataset, count(*) AS total_events FROM silver
