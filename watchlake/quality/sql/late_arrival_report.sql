WITH archive AS (FROM activity_bronze),
     lags AS (
         SELECT region,
                (try_cast(regexp_extract(_ingestion_ts, '^\d{4}-\d\d-\d\d') AS DATE)
                 - activity_date)::INTEGER AS lag_days,
                count(*) AS events
         FROM ({{plans/clean_events}})
         GROUP BY ALL
     )
SELECT *,
       sum(events) OVER (PARTITION BY region ORDER BY lag_days NULLS LAST)
       / sum(events) OVER (PARTITION BY region) AS cumulative_share
FROM lags
