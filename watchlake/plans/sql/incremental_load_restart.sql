WITH archive AS (FROM activity_bronze),
     silver AS ({{plans/clean_events}}),
     facts AS (
         SELECT old_mark,
                (SELECT count(*) FROM archive WHERE _ingestion_ts > old_mark) AS waiting,
                greatest(old_mark, (SELECT max(_ingestion_ts) FROM archive)) AS new_mark,
                (SELECT count(*) FROM silver WHERE _ingestion_ts <= old_mark) AS old_events,
                (SELECT count(*) FROM silver) AS all_events
         FROM ({{plans/high_water_mark}}) AS saved (old_mark)
     )
SELECT 1 AS run_no, if(waiting = 0, 'skipped', 'failed') AS status, waiting AS new_rows,
       waiting AS appended_rows, old_mark AS mark, old_events AS silver_rows,
       old_events AS gold_events
FROM facts
UNION ALL
SELECT 2, if(waiting = 0, 'skipped', 'success'), waiting, waiting, new_mark, all_events, all_events
FROM facts
UNION ALL
SELECT 3, 'skipped', 0, waiting, new_mark, all_events, all_events FROM facts
